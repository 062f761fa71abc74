SELECT city, month, count(*) AS days, sum(score) / days AS mean_score,
       (rank() OVER (PARTITION BY city ORDER BY mean_score DESC))::INT AS month_rank
FROM ({{city_history}})
GROUP BY city, month
