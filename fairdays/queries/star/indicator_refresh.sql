SELECT city, year, month, count(*) AS days,
       count(*) FILTER (ideal_temp) AS ideal_temp_days,
       count(*) FILTER (low_rain) AS low_rain_days,
       count(*) FILTER (low_wind) AS low_wind_days,
       count(*) FILTER (low_rain AND low_wind) AS calm_dry_days,
       count(*) FILTER (recommended) AS recommended_days,
       avg(score) AS mean_score
FROM ({{city_history}})
GROUP BY ALL
