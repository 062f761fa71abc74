SELECT city, observed_at, avg_temp, avg(avg_temp) OVER peers AS normal_temp,
       (avg_temp - normal_temp) / nullif(stddev_samp(avg_temp) OVER peers, 0) AS z_score
FROM ({{city_history}})
WINDOW peers AS (PARTITION BY city, month)
QUALIFY count(avg_temp) OVER peers >= 20 AND count(DISTINCT avg_temp) OVER peers > 1
    AND abs(z_score) > 3
