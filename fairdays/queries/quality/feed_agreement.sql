WITH cells AS (
    FROM (SELECT * REPLACE (humidity::DOUBLE AS humidity) FROM ({{per_feed}}))
    UNPIVOT (value FOR measure IN (avg_temp, humidity, precipitation, wind_speed, visibility)))
SELECT city, measure, count(*) AS pairs, avg(a.value) AS archive_mean, avg(d.value) AS daily_mean,
       avg(abs(a.value - d.value)) AS mean_abs_diff
FROM cells a JOIN cells d USING (city, observed_at, measure)
WHERE a.run_date IS NULL AND d.run_date IS NOT NULL
GROUP BY ALL
