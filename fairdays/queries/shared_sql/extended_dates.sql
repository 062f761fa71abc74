SELECT *, false AS is_new FROM known_dates
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM known_dates)
           + row_number() OVER (ORDER BY observed_at), observed_at, true
FROM (SELECT observed_at FROM ({{scored}}) EXCEPT SELECT full_date FROM known_dates)
