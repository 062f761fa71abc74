SELECT path, {{scored_columns}}
FROM ({{daily_lines}})
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at ORDER BY run_date DESC, path DESC, row_no DESC) = 1
