WITH known AS (SELECT city, observed_date, avg_temp FROM ({{days}}) WHERE avg_temp IS NOT NULL),
dates AS (
    SELECT city,
           unnest(generate_series(min(observed_date), max(observed_date), INTERVAL 1 DAY))::DATE AS d
    FROM known GROUP BY city)
SELECT dates.city, d AS observed_date,
       CASE WHEN a.observed_date = d THEN a.avg_temp
            WHEN b.observed_date - a.observed_date <= 4
            THEN a.avg_temp + (b.avg_temp - a.avg_temp) * (d - a.observed_date)
                              / (b.observed_date - a.observed_date) END AS avg_temp,
       CASE WHEN a.observed_date = d THEN 'observed'
            WHEN b.observed_date - a.observed_date <= 4 THEN 'interpolated'
            ELSE 'missing' END AS source
FROM dates
ASOF JOIN known a ON a.city = dates.city AND d >= a.observed_date
ASOF JOIN known b ON b.city = dates.city AND d <= b.observed_date
