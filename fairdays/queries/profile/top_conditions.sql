SELECT *, 100 * row_count / sum(row_count) OVER () AS "percent"
FROM (
    SELECT conditions, (row_number() OVER (ORDER BY count(*) DESC, conditions))::INT AS position,
           count(*) AS row_count
    FROM ({{history}})
    WHERE conditions IS NOT NULL
    GROUP BY conditions)
WHERE position <= 5
