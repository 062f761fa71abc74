SELECT count(*) AS row_count, count(DISTINCT city) AS city_count,
       count(*) FILTER (recommended) AS recommended_days,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed,
       min(avg_temp) AS min_avg_temp, max(avg_temp) AS max_avg_temp,
       max(precipitation) AS max_precipitation, min(score) AS min_score, max(score) AS max_score
FROM ({{history}})
