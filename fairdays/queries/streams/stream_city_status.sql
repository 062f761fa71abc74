SELECT city, observed_at, avg_temp, conditions, score,
       lag(observed_at) OVER in_time AS previous_at, lag(score) OVER in_time AS previous_score
FROM ({{city_history}})
WINDOW in_time AS (PARTITION BY city ORDER BY observed_at)
QUALIFY lead(observed_at) OVER in_time IS NULL
