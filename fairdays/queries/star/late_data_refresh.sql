WITH sides AS (SELECT *, (run_date > DATE '2025-07-10') IS TRUE AS is_change FROM ({{scored}}))
SELECT city, observed_at, conditions, {{fact_values}},
       bool_or(is_change) OVER (PARTITION BY year, month) AS refreshed
FROM sides
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY is_change DESC, row_id DESC) = 1
