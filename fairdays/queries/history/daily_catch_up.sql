SELECT * FROM (
    SELECT * EXCLUDE (row_id, run_date), NULL::DATE AS from_run FROM ({{history}})
    UNION ALL
    SELECT {{scored_columns}}, run_date FROM ({{rolled_up}}))
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY from_run NULLS LAST) = 1
