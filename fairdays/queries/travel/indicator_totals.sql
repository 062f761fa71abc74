SELECT city, year, season, count(*) AS days, count(DISTINCT city) AS cities,
       count(*) FILTER (recommended) AS recommended_days, avg(score) AS mean_score
FROM ({{city_history}})
GROUP BY CUBE (city, year, season)
HAVING days > 0
