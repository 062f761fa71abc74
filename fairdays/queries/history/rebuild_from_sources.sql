SELECT city, observed_at, conditions, {{fact_values}}, source
FROM (
    SELECT {{scored_columns}}, 'daily' AS source, run_date, path, row_no FROM ({{daily_lines}})
    UNION ALL
    SELECT {{scored_columns}}, 'archive', NULL, NULL, line_no FROM ({{raw_archive}}))
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at ORDER BY run_date DESC NULLS LAST, path DESC, row_no DESC) = 1
