SELECT {{fresh_ids}}, city, observed_at, conditions, year, month, day, season, {{fact_values}}
FROM ({{history}})
