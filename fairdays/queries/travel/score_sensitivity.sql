WITH scenarios (scenario, warmest, wind_factor, rain_days) AS (
    VALUES ('base', 30, 1, 1), ('max_28', 28, 1, 1), ('wind_kmh', 30, 3.6, 1),
           ('rain_per_day', 30, 1, 3)),
rescored AS (
    SELECT city, scenario, recommended,
           if(avg_temp BETWEEN 20 AND warmest, 30, 0)
           + if(precipitation / if(run_date IS NULL, 1, rain_days) < 5, 30, 0)
           + if(wind_speed * if(run_date IS NULL, 1, wind_factor) < 20, 20, 0)
           + if(visibility > 5, 20, 0) AS points
    FROM ({{city_history}}), scenarios)
SELECT city, scenario, count(*) AS days, count(*) FILTER (points = 100) AS recommended_days,
       count(*) FILTER ((points = 100) <> recommended) AS flipped_days, avg(points) AS mean_score
FROM rescored
GROUP BY ALL
