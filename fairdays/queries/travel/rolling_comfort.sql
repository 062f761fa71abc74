SELECT city, observed_date, (count(*) OVER recent)::INT AS days,
       avg(score) OVER recent AS mean_score, avg(avg_temp) OVER recent AS mean_temp,
       sum(precipitation) OVER recent AS total_precipitation
FROM ({{days}})
WINDOW recent AS (PARTITION BY city ORDER BY observed_date RANGE INTERVAL 29 DAYS PRECEDING)
