WITH temps AS (SELECT season, avg_temp AS value FROM ({{history}}) WHERE avg_temp IS NOT NULL),
judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM temps JOIN (SELECT season, {{statistics}} FROM temps GROUP BY season) USING (season))
SELECT season, list_position(['Hiver', 'Printemps', 'Été', 'Automne'], season) AS position,
       value_count, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY ALL
