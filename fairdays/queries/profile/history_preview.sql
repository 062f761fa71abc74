SELECT (row_number() OVER (ORDER BY observed_at, city NULLS LAST))::INT AS position,
       city, observed_at, {{measures}}, conditions, score
FROM ({{history}})
QUALIFY position <= 5
