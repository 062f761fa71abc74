WITH rows AS (SELECT run_date, observed_at, (city, observed_at) AS key FROM ({{scored}})),
runs AS (SELECT DISTINCT run_date AS run FROM rows WHERE run_date IS NOT NULL)
SELECT run AS run_date,
       count(*) FILTER (r.run_date = run) AS batch_rows,
       count(DISTINCT key) - count(DISTINCT key) FILTER (r.run_date IS DISTINCT FROM run) AS inserted,
       count(DISTINCT key) FILTER (r.run_date = run) - inserted AS replaced,
       count(DISTINCT key) AS history_rows,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM runs JOIN rows r ON coalesce(r.run_date, DATE '0001-01-01') <= run
GROUP BY run
