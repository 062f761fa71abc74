SELECT city, lag(observed_date) OVER (PARTITION BY city ORDER BY observed_date) + 1 AS gap_start,
       observed_date - 1 AS gap_end, (gap_end - gap_start + 1)::INT AS missing_days
FROM ({{days}})
QUALIFY missing_days > 0
