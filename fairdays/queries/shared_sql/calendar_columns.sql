year(observed_at)::INT AS year,
month(observed_at)::INT AS month,
day(observed_at)::INT AS day,
CASE WHEN month(observed_at) IN (12, 1, 2) THEN 'Hiver'
     WHEN month(observed_at) <= 5 THEN 'Printemps'
     WHEN month(observed_at) <= 8 THEN 'Été'
     ELSE 'Automne' END AS season
