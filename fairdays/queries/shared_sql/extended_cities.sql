SELECT *, false AS is_new FROM known_cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM known_cities)
           + row_number() OVER (ORDER BY city NULLS FIRST), city, true
FROM (SELECT city FROM ({{scored}}) EXCEPT SELECT city_name FROM known_cities)
