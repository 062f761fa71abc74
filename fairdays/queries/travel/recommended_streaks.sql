SELECT city, min(observed_date) AS start_date, max(observed_date) AS end_date,
       count(*)::INT AS days, avg(avg_temp) AS mean_temp
FROM (SELECT *, (row_number() OVER (PARTITION BY city ORDER BY observed_date))::INT AS n
      FROM ({{days}}) WHERE recommended)
GROUP BY city, observed_date - n
HAVING count(*) >= 3
