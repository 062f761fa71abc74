WITH texts AS (
    SELECT city, conditions, season FROM ({{history}}) UNION ALL SELECT NULL, NULL, NULL),
counts AS (
    SELECT column_name, value, count(value) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS value_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM counts
GROUP BY column_name
