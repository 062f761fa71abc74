-- The ids that a load into an empty star gives.
dense_rank() OVER (ORDER BY city NULLS FIRST) AS city_id,
dense_rank() OVER (ORDER BY observed_at) AS date_id,
dense_rank() OVER (ORDER BY conditions NULLS FIRST) AS condition_id
