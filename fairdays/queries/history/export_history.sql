SELECT row_number() OVER (ORDER BY observed_at, city NULLS FIRST) AS position,
       * EXCLUDE (row_id, run_date)
FROM ({{history}})
