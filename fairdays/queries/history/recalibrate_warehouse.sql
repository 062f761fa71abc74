WITH converted AS (
    SELECT * EXCLUDE (year, month, day, season, ideal_temp, low_wind, low_rain, good_visibility,
                      score, recommended)
             REPLACE (wind_speed * IF(run_date IS NULL, 1, {{wind_to_kmh}}) AS wind_speed,
                      precipitation / IF(run_date IS NULL, 1, 3) AS precipitation),
           IF(run_date IS NULL, 'archive', 'converted') AS source, score AS old_score
    FROM ({{history}})),
run AS (
    SELECT *, 'run' AS source
    FROM ({{rolled_up: three_days=one_day, wind_as_given=wind_to_kmh}})
    WHERE run_date = DATE '2025-07-19')
SELECT city, observed_at, conditions, {{fact_values}}, source,
       max(old_score) OVER (PARTITION BY city, observed_at) AS old_score
FROM (SELECT {{scored_columns: warmest=stricter_warmest}}, source, old_score
      FROM (FROM converted UNION ALL BY NAME FROM run))
QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY source = 'run' DESC) = 1
