SELECT * EXCLUDE (run_date) FROM ({{history}})
