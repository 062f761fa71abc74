SELECT line_no, {{scored_columns}} FROM ({{raw_archive}}) WHERE observed_at IS NOT NULL
