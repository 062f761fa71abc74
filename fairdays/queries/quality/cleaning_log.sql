SELECT run_date, count(observed_at) AS rows_kept, count(*) - rows_kept AS rows_dropped,
       {{statistics}}
FROM (SELECT *, CASE WHEN observed_at IS NOT NULL THEN precipitation END AS value FROM ({{parsed}}))
GROUP BY run_date
