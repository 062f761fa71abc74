-- The archive as raw observations.
SELECT line_no, name AS city, TIMESTAMP '2025-08-01 06:00:00' AS extracted_at,
       datetime + TIME '12:00' AS observed_at, temp AS avg_temp, tempmin AS min_temp,
       tempmax AS max_temp, round_even(humidity, 0)::INT AS humidity, precip AS precipitation,
       windspeed AS wind_speed, visibility, string_split(conditions, ',')[1] AS conditions,
       24 AS interval_count
FROM ({{archive}})
