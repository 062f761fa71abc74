SELECT city, coalesce(h.month, 0) AS month,
       count(*) FILTER (year = 2020) AS days_a,
       count(*) FILTER (year = 2025) AS days_b,
       count(*) FILTER (year = 2020 AND ideal_temp) AS ideal_days_a,
       count(*) FILTER (year = 2025 AND ideal_temp) AS ideal_days_b,
       count(*) FILTER (year = 2020 AND low_rain AND low_wind) AS calm_dry_days_a,
       count(*) FILTER (year = 2025 AND low_rain AND low_wind) AS calm_dry_days_b,
       avg(score) FILTER (year = 2020) AS mean_score_a,
       avg(score) FILTER (year = 2025) AS mean_score_b,
       ideal_days_b / nullif(days_b, 0) - ideal_days_a / nullif(days_a, 0) AS ideal_rate_change,
       calm_dry_days_b / nullif(days_b, 0) - calm_dry_days_a / nullif(days_a, 0)
           AS calm_dry_rate_change,
       mean_score_b - mean_score_a AS score_change
FROM ({{city_history}}) h
WHERE year IN (2020, 2025)
GROUP BY GROUPING SETS ((city, h.month), (city))
