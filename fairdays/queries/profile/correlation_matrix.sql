WITH numbers AS (
    SELECT row_id, avg_temp, precipitation, wind_speed, score::DOUBLE AS score FROM ({{history}})
    UNION ALL BY NAME SELECT -1 AS row_id),
cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_id)))),
pairs AS (
    SELECT a.name AS variable, b.name AS other, nullif(corr(a.value, b.value), 'NaN') AS r
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL)
FROM pairs PIVOT (max(r) FOR other IN ('avg_temp', 'precipitation', 'wind_speed', 'score'))
