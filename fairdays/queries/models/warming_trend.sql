WITH centred AS (
    SELECT city, observed_at::DATE - DATE '2020-01-01' AS day_no,
           day_no - avg(day_no) OVER peers AS x, avg_temp - avg(avg_temp) OVER peers AS y,
           count(DISTINCT year) OVER peers AS years
    FROM ({{city_history}})
    WHERE avg_temp BETWEEN -90 AND 60
    WINDOW peers AS (PARTITION BY city, month)),
slopes AS (
    SELECT city, sum(x * y) / sum(x * x) AS slope FROM centred GROUP BY city HAVING max(years) > 1)
SELECT city, count(*) AS days, slope * 3652.5 AS trend_per_decade,
       sqrt(avg((y - slope * x) ^ 2)) AS rmse
FROM centred JOIN slopes USING (city)
GROUP BY city, slope
