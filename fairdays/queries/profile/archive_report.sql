SELECT count(*) AS row_count, 12 AS column_count, count(DISTINCT name) AS city_count,
       count(DISTINCT conditions) AS label_count,
       min(datetime) AS first_date, max(datetime) AS last_date,
       coalesce(sum(missing_count), 0)::BIGINT AS missing_cells,
       count(*) FILTER (missing_count > 0) AS incomplete_rows
FROM archive_days JOIN ({{archive_mask}}) USING (line_no)
