WITH days AS ({{days}}),
stays AS (
    SELECT a.city, a.month, a.day, sum(b.score) AS points
    FROM days a
    JOIN days b ON a.city = b.city AND b.observed_date BETWEEN a.observed_date AND a.observed_date + 6
    GROUP BY a.city, a.observed_date, a.month, a.day
    HAVING count(*) = 7)
SELECT city, month AS start_month, day AS start_day, count(*) AS stays,
       sum(points) / (7 * count(*)) AS mean_score
FROM stays
GROUP BY city, month, day
QUALIFY row_number() OVER (PARTITION BY city ORDER BY mean_score DESC, month, day) = 1
