-- The history after the run of 2025-07-19, with the score of each row's fact.
WITH before AS ({{history}}),
batch AS (SELECT {{scored_columns}} FROM ({{rolled_up}}) WHERE run_date = DATE '2025-07-19'),
merged AS (
    SELECT * FROM (
        SELECT * EXCLUDE (row_id, run_date), false AS from_run FROM before
        UNION ALL SELECT *, true FROM batch)
    QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY from_run DESC) = 1)
SELECT m.*,
       coalesce(b.score, CASE WHEN m.observed_at <= (SELECT max(observed_at)::DATE FROM before)
                              THEN NULL ELSE m.score END) AS fact_score
FROM merged m
LEFT JOIN before b ON m.city IS NOT DISTINCT FROM b.city AND m.observed_at = b.observed_at
