WITH starts AS (
    SELECT *, row({{measures}}, conditions) AS content
    FROM ({{scored}})
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY city, observed_at ORDER BY row_id))
SELECT city, observed_at, (row_number() OVER in_order)::INT AS version, row_id, run_date, avg_temp,
       score, lead(row_id) OVER in_order AS replaced_by
FROM starts
WINDOW in_order AS (PARTITION BY city, observed_at ORDER BY row_id)
QUALIFY count(*) OVER (PARTITION BY city, observed_at) > 1
