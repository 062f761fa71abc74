SELECT * EXCLUDE (row_id, run_date)
FROM ({{scored}})
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at ORDER BY run_date DESC NULLS LAST, row_id DESC) = 1
