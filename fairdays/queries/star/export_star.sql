SELECT {{fresh_ids}}, city, observed_at, conditions, {{fact_values}}
FROM ({{history}})
