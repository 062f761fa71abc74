WITH history AS (SELECT * EXCLUDE (row_id, run_date) FROM ({{history}})),
filled AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM history)
SELECT column_name,
       CASE WHEN column_name IN ('city', 'conditions', 'season') THEN 'string'
            WHEN column_name IN ('extracted_at', 'observed_at') THEN 'timestamp_ntz'
            WHEN column_name IN ('humidity', 'year', 'month', 'day', 'score') THEN 'int'
            WHEN column_name IN ('ideal_temp', 'low_wind', 'low_rain', 'good_visibility',
                                 'recommended') THEN 'boolean'
            ELSE 'double' END AS data_type,
       row_count - value_count AS null_count, row_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE value_count)
