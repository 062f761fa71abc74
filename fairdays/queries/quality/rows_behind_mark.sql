WITH rows AS (SELECT *, coalesce(run_date, DATE '0001-01-02') AS run FROM ({{scored}}))
SELECT row_id, run_date, city, observed_at,
       (max(observed_at) OVER (
           ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))::DATE AS mark,
       (run_date - observed_at::DATE)::INT AS days_late,
       if(min(run) OVER (PARTITION BY city, observed_at) < run, 'correction', 'new_day') AS kind
FROM rows
QUALIFY days_late > 0 AND observed_at <= mark
