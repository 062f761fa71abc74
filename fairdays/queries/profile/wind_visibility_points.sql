SELECT season, wind_speed, visibility, count(*) AS row_count
FROM ({{history}})
WHERE wind_speed IS NOT NULL AND visibility IS NOT NULL
GROUP BY ALL
