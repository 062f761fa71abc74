WITH predicted AS (
    SELECT city, forecast_at::DATE AS datetime, (datetime - fetched_at::DATE)::INT AS lead_days,
           avg(temp) AS temp
    FROM ({{intervals}}) JOIN ({{all_places}}) USING (lat, lon)
    WHERE dt + temp IS NOT NULL
    GROUP BY response_id, city, datetime, fetched_at
    HAVING count(*) = 8),
actual AS (
    SELECT name AS city, datetime, temp
    FROM ({{archive}})
    QUALIFY row_number() OVER (PARTITION BY name, datetime ORDER BY line_no DESC) = 1)
SELECT city, lead_days, count(*) AS predictions, avg(p.temp - a.temp) AS bias,
       avg(abs(p.temp - a.temp)) AS mean_abs_error
FROM predicted p JOIN actual a USING (city, datetime)
WHERE a.temp IS NOT NULL
GROUP BY ALL
