SELECT * FROM ({{archive}}) ORDER BY line_no LIMIT 5
