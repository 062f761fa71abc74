-- The dated observations, scored.
SELECT row_id, run_date, {{scored_columns}}
FROM ({{parsed}})
WHERE observed_at IS NOT NULL
