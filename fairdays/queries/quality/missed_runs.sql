WITH runs AS (SELECT DISTINCT run_date FROM observations),
cities AS (
    SELECT city, min(run_date) AS first_run, max(run_date) AS last_run,
           count(DISTINCT run_date) AS delivered_runs
    FROM ({{scored}})
    WHERE city IS NOT NULL AND run_date IS NOT NULL
    GROUP BY city)
SELECT *,
       (SELECT count(*) FROM runs WHERE run_date >= first_run) - delivered_runs AS missed_runs,
       (SELECT count(*) FROM runs WHERE run_date > last_run) AS silent_runs
FROM cities
