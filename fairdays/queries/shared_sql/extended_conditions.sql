SELECT *, false AS is_new FROM known_conditions
UNION ALL
SELECT (SELECT coalesce(max(condition_id), 0) FROM known_conditions)
           + row_number() OVER (ORDER BY conditions NULLS FIRST), conditions, true
FROM (SELECT conditions FROM ({{history}}) EXCEPT SELECT condition_name FROM known_conditions)
