-- One raw observation per city and run, from its last valid forecast.
SELECT response_id, run_date, city, fetched_at AS extracted_at,
       run_date + TIME '12:00' AS observed_at,
       printf('%.1f', sum(temp ORDER BY position) / count(*))::DOUBLE AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp,
       try_cast(printf('%.0f', sum(i.humidity ORDER BY position) / count(*)) AS INT) AS humidity,
       printf('%.1f', sum(rain ORDER BY position))::DOUBLE AS precipitation,
       printf('%.1f', sum(i.wind_speed ORDER BY position) / count(*) * {{wind_as_given}})::DOUBLE
           AS wind_speed,
       printf('%.1f', sum(i.visibility ORDER BY position) / count(*))::DOUBLE AS visibility,
       min(description) FILTER (position = 1) AS conditions,
       count(*)::INT AS interval_count
FROM ({{intervals}}) i JOIN ({{all_places}}) USING (lat, lon)
GROUP BY response_id, run_date, city, fetched_at
HAVING count(temp + i.humidity + i.wind_speed) = count(*) AND conditions IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, run_date ORDER BY response_id DESC) = 1
