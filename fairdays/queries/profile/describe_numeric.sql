WITH numbers AS (
    SELECT COLUMNS(*)::DOUBLE FROM (SELECT {{measures}}, year, month, day, score FROM ({{history}}))
    UNION ALL BY NAME SELECT NULL AS score)
SELECT column_name, {{statistics}}
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
