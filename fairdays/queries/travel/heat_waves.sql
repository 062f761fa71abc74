WITH days AS (
    SELECT *, cume_dist() OVER (PARTITION BY city ORDER BY max_temp) AS share
    FROM ({{days}}) WHERE max_temp IS NOT NULL),
thresholds AS (SELECT city, min(max_temp) AS threshold FROM days WHERE share >= 0.95 GROUP BY city),
hot AS (
    SELECT *, (row_number() OVER (PARTITION BY city ORDER BY observed_date))::INT AS n
    FROM days JOIN thresholds USING (city)
    WHERE max_temp > threshold)
SELECT city, min(observed_date) AS start_date, max(observed_date) AS end_date,
       count(*)::INT AS days, max(max_temp) AS peak_temp, threshold
FROM hot
GROUP BY city, threshold, observed_date - n
HAVING count(*) >= 3
