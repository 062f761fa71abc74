SELECT city, count(*) AS days, min(observed_at) AS first_observed, max(observed_at) AS last_observed,
       avg(avg_temp) AS mean_temp, avg(humidity) AS mean_humidity,
       avg(precipitation) AS mean_precipitation, avg(wind_speed) AS mean_wind,
       avg(visibility) AS mean_visibility, avg(score) AS mean_score,
       first(conditions ORDER BY label_days DESC, conditions) AS usual_condition
FROM (SELECT *, count(conditions) OVER (PARTITION BY city, conditions) AS label_days
      FROM ({{city_history}}))
GROUP BY city
