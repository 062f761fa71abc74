-- The last observation of each named city, time and feed.
SELECT * FROM ({{scored}})
WHERE city IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at, run_date IS NULL ORDER BY row_id DESC) = 1
