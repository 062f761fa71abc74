WITH intervals AS ({{intervals}}),
judged AS (
    SELECT response_id, lat, lon, run_date,
           CASE WHEN payload IS NULL THEN 'no_payload'
                WHEN NOT json_valid(payload) THEN 'malformed'
                WHEN len(entries) = 0 THEN 'no_intervals'
                WHEN response_id IN (SELECT response_id FROM intervals
                                     WHERE temp + humidity + wind_speed IS NULL) THEN 'missing_measure'
                WHEN response_id IN (SELECT response_id FROM intervals
                                     WHERE position = 1 AND description IS NULL) THEN 'missing_label'
                WHEN NOT EXISTS (FROM ({{all_places}}) p WHERE p.lat = r.lat AND p.lon = r.lon)
                THEN 'unknown_place' END AS reason
    FROM ({{responses}}) r)
SELECT * FROM judged WHERE reason IS NOT NULL
