SELECT city, count(*) AS days,
       count(*) FILTER (low_rain) AS low_rain_days,
       count(*) FILTER (low_wind) AS low_wind_days,
       count(*) FILTER (low_rain AND low_wind) AS calm_dry_days,
       count(*) FILTER (ideal_temp) AS ideal_temp_days,
       calm_dry_days / days AS calm_dry_rate, ideal_temp_days / days AS ideal_temp_rate
FROM ({{city_history}})
GROUP BY city
