SELECT line_no, COLUMNS('^([^l].*)') IS NULL AS "\1_missing",
       (12 - list_count([UNPACK(COLUMNS(* EXCLUDE line_no)::VARCHAR)]))::INT AS missing_count
FROM ({{archive}})
