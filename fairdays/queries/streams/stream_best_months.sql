SELECT city, month, count(*) AS days, count(*) FILTER (recommended) AS recommended_days,
       recommended_days / days AS share
FROM ({{city_history}})
GROUP BY city, month
