WITH before AS ({{history}}),
facts AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (row_id, run_date), false AS from_run FROM before
        UNION ALL
        SELECT {{scored_columns}}, true FROM ({{rolled_up}})
        WHERE run_date = DATE '2025-07-19'
          AND (observed_at <= (SELECT max(observed_at)::DATE FROM before)) IS NOT TRUE)
    QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY from_run) = 1),
changes AS ({{compare_years: city_history=city_facts}})
SELECT m.*, o.days AS city_days, last_observed, mean_temp, usual_condition,
       calm_dry_days, ideal_temp_days,
       c.ideal_rate_change, c.calm_dry_rate_change, c.score_change,
       y.score_change AS year_score_change
FROM ({{monthly_score: city_history=city_facts}}) m
JOIN ({{city_overview: city_history=city_facts}}) o USING (city)
JOIN ({{comfort_day_counts: city_history=city_facts}}) USING (city)
LEFT JOIN changes c ON c.city = m.city AND c.month = m.month
LEFT JOIN changes y ON y.city = m.city AND y.month = 0
