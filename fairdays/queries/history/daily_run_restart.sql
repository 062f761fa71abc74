WITH before AS ({{history}}),
after AS ({{after_daily_run}}),
members AS (
    SELECT city, observed_at, conditions, false AS added FROM before
    UNION ALL
    SELECT city, observed_at, conditions, true FROM after a
    ANTI JOIN before b ON a.city IS NOT DISTINCT FROM b.city AND a.observed_at = b.observed_at
    WHERE fact_score IS NOT NULL),
sizes (table_name, row_count, rows_before) AS (
    SELECT 'history', count(*), (SELECT count(*) FROM before) FROM after
    UNION ALL SELECT 'fact_weather', count(fact_score), (SELECT count(*) FROM before) FROM after
    UNION ALL SELECT 'dim_city', count(DISTINCT [city]),
                     count(DISTINCT [city]) FILTER (NOT added) FROM members
    UNION ALL SELECT 'dim_date', count(DISTINCT observed_at),
                     count(DISTINCT observed_at) FILTER (NOT added) FROM members
    UNION ALL SELECT 'dim_conditions', count(DISTINCT [conditions]),
                     count(DISTINCT [conditions]) FILTER (NOT added) FROM members)
SELECT table_name, row_count, row_count - rows_before AS rows_added, 0::BIGINT AS repeated_keys,
       (SELECT max(observed_at)::DATE FROM after) AS mark
FROM sizes
