WITH first_load AS ({{early_history}})
SELECT city, observed_at, conditions, {{fact_values}}, load_no
FROM (
    SELECT *, 1 AS load_no FROM first_load
    UNION ALL
    SELECT *, 2 FROM ({{history}})
    WHERE (observed_at <= (SELECT max(observed_at)::DATE FROM first_load)) IS NOT TRUE)
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY load_no) = 1
