-- The last observation of each named city and date.
SELECT *, observed_at::DATE AS observed_date
FROM ({{scored}})
WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, observed_date ORDER BY row_id DESC) = 1
