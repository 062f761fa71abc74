SELECT date_id, full_date, {{calendar_columns}}, is_new
FROM (SELECT *, full_date AS observed_at FROM ({{extended_dates}}))
