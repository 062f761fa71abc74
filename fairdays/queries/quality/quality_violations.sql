SELECT row_id, rule, run_date, city
FROM (
    SELECT row_id, run_date, city,
           observed_at IS NULL AS bad_time,
           coalesce(city, '') = '' AS no_city,
           avg_temp + precipitation + wind_speed IS NULL AS missing_measure,
           least(avg_temp, min_temp, max_temp) < -90
               OR greatest(avg_temp, min_temp, max_temp) > 60 AS temp_range,
           min_temp > avg_temp OR avg_temp > max_temp OR min_temp > max_temp AS temp_order,
           humidity < 0 OR humidity > 100 AS humidity_range,
           precipitation < 0 OR wind_speed < 0 OR visibility < 0 AS negative_measure
    FROM ({{parsed}}))
UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (row_id, run_date, city))))
WHERE broken
