SELECT city, season, factor, count(*) AS days,
       count(*) FILTER (NOT passed) AS failed_days,
       count(*) FILTER (measure IS NULL) AS missing_days,
       count(*) FILTER (NOT passed AND passes = 3) AS sole_days
FROM (
    SELECT city, season,
           ideal_temp::INT + low_rain::INT + low_wind::INT + good_visibility::INT AS passes,
           unnest(['temperature', 'rain', 'wind', 'visibility']) AS factor,
           unnest([avg_temp, precipitation, wind_speed, visibility]) AS measure,
           unnest([ideal_temp, low_rain, low_wind, good_visibility]) AS passed
    FROM ({{city_history}}))
GROUP BY ALL
