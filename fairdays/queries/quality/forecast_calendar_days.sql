SELECT city, forecast_at::DATE AS forecast_date, count(*)::INT AS intervals, avg(temp) AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, sum(rain) AS precipitation,
       avg(wind_speed) * 3.6 AS wind_kmh
FROM (
    FROM ({{intervals}}) JOIN ({{all_places}}) USING (lat, lon)
    WHERE dt + temp + wind_speed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, dt ORDER BY response_id DESC, position DESC) = 1)
GROUP BY ALL
