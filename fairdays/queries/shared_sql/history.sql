-- The last observation of each city and time.
SELECT * FROM ({{scored}}) {{last_per_key}}
