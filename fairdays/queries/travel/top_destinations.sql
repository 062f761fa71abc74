SELECT month,
       (row_number() OVER (
           PARTITION BY month ORDER BY recommended_share DESC, mean_score DESC, city))::INT
           AS position,
       city, days, recommended_share, mean_score
FROM (
    SELECT city, month, count(*) AS days, count(*) FILTER (recommended) / days AS recommended_share,
           sum(score) / days AS mean_score
    FROM ({{city_history}})
    GROUP BY city, month)
WHERE days >= 20
QUALIFY position <= 10
