SELECT * EXCLUDE (response_id) FROM ({{rolled_up}})
