SELECT path, row_no, run_date, {{scored_columns}}
FROM ({{daily_lines}})
WHERE observed_at IS NOT NULL
