SELECT name, count(*) AS row_count, count(DISTINCT datetime) AS distinct_days,
       min(datetime) AS first_date, max(datetime) AS last_date,
       row_number() OVER (ORDER BY row_count DESC, name) AS position
FROM archive_days
WHERE name IS NOT NULL
GROUP BY name
