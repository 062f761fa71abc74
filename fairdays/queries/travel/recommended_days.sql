SELECT city, count(*) AS recommended_days,
       row_number() OVER (ORDER BY recommended_days, city) AS position
FROM ({{city_history}})
WHERE recommended
GROUP BY city
