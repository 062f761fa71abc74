WITH undated AS (
    SELECT path, count(*) AS lines FROM ({{daily_lines}}) WHERE observed_at IS NULL GROUP BY path)
SELECT path, run_date, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing,
       CASE WHEN status = 'loaded' THEN len(records) - 1 END AS data_rows,
       CASE WHEN status = 'loaded' THEN coalesce(undated.lines, 0) END AS undated_rows,
       bool_or(status = 'loaded') OVER (PARTITION BY run_date) AS folder_ok
FROM ({{daily_files}}) LEFT JOIN undated USING (path)
