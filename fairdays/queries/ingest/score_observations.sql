SELECT * EXCLUDE (run_date) FROM ({{scored}})
