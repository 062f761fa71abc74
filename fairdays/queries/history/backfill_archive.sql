SELECT city, observed_at, conditions, {{fact_values}},
       CASE WHEN NOT bool_or(downloaded) OVER versions THEN 'kept'
            WHEN bool_and(downloaded) OVER versions THEN 'inserted'
            WHEN downloaded THEN 'replaced'
            ELSE 'protected' END AS action
FROM (
    SELECT * EXCLUDE (run_date), run_date IS NOT NULL AS daily, false AS downloaded
    FROM ({{history}})
    UNION ALL
    SELECT *, false, true FROM ({{init_archive}}))
WINDOW versions AS (PARTITION BY city, observed_at)
QUALIFY row_number() OVER (versions ORDER BY daily DESC, downloaded DESC, row_id DESC) = 1
