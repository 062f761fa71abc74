SELECT line_no, name, datetime, temp,
       row_number() OVER (PARTITION BY name ORDER BY datetime NULLS LAST, line_no) AS position
FROM ({{archive}})
WHERE name IS NOT NULL
