-- From a file's content: its lines, the fields of each, and the header.
[line FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF trim(line) <> '']
    AS lines,
[[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
  FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
 FOR line IN lines] AS records,
records[1] AS header
