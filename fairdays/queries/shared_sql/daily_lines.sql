-- The data lines of the loaded daily files, as raw observations.
SELECT * REPLACE ({{parsed_times}})
FROM (
    SELECT path, run_date, (n - 1)::INT AS row_no,
           nullif(records[n][list_position(header, 'ville')], '') AS city,
           records[n][list_position(header, 'date_extraction')] AS extracted_at,
           records[n][list_position(header, 'date_observation')] AS observed_at,
           [CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN records[n]] AS doubles,
           [CASE WHEN field NOT LIKE '%.%' THEN try_cast(field AS INT) END
            FOR field IN records[n]] AS integers,
           doubles[list_position(header, 'temperature_moy')] AS avg_temp,
           doubles[list_position(header, 'temp_min')] AS min_temp,
           doubles[list_position(header, 'temp_max')] AS max_temp,
           integers[list_position(header, 'humidite_moy')] AS humidity,
           doubles[list_position(header, 'precipitation')] AS precipitation,
           doubles[list_position(header, 'vent_moyen')] AS wind_speed,
           doubles[list_position(header, 'visibilite_moy')] AS visibility,
           nullif(records[n][list_position(header, 'conditions')], '') AS conditions
    FROM (SELECT *, unnest(range(2, len(records) + 1)) AS n FROM ({{daily_files}}))
    WHERE status = 'loaded')
