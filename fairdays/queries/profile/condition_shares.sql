SELECT conditions, count(*) AS row_count, row_count / sum(row_count) OVER () * 100 AS "percent",
       printf('%s - %.1f%%', conditions, "percent") AS legend,
       (row_number() OVER (ORDER BY row_count DESC, conditions))::INT AS position
FROM archive_days
WHERE conditions IS NOT NULL
GROUP BY conditions
