WITH history AS (SELECT *, row(conditions, {{fact_values}}) AS content FROM ({{history}})),
facts AS (SELECT *, row(conditions, {{fact_values}}) AS content FROM ({{early_history}}))
SELECT h.year, h.month, count(*) AS history_rows, count(f.row_id) AS facts,
       count(*) FILTER (f.row_id IS NULL) AS missing,
       count(f.row_id) FILTER (h.content IS DISTINCT FROM f.content) AS stale,
       0::BIGINT AS orphaned
FROM history h
LEFT JOIN facts f ON h.city IS NOT DISTINCT FROM f.city AND h.observed_at = f.observed_at
GROUP BY h.year, h.month
