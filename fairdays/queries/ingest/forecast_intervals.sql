SELECT * EXCLUDE (fetched_at, dt) FROM ({{intervals}})
