WITH sides AS (
    SELECT *, (run_date = (SELECT max(run_date) FROM observations)) IS TRUE AS in_batch
    FROM ({{scored}}))
SELECT * EXCLUDE (row_id, run_date, in_batch),
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN bool_and(in_batch) OVER (PARTITION BY city, observed_at) THEN 'inserted'
            ELSE 'replaced' END AS action
FROM sides
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY in_batch DESC, row_id DESC) = 1
