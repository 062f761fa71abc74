WITH files AS (SELECT path, {{csv_columns}} FROM archive_shards WHERE suffix(path, '.csv')),
seen AS (
    SELECT *, [record[n] FOR record IN records[2:] IF record[n] NOT IN ('', 'NaN')] AS texts
    FROM (SELECT *, generate_subscripts(header, 1) AS n FROM files))
SELECT path, n::INT AS position, header[n] AS column_name,
       CASE WHEN len(texts) = 0 THEN 'empty'
            WHEN list_bool_and([regexp_full_match(t, '-?\d+') FOR t IN texts]) THEN 'bigint'
            WHEN list_bool_and([regexp_full_match(t, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                                FOR t IN texts]) THEN 'double'
            WHEN list_bool_and([regexp_full_match(t, '\d{4}-\d\d-\d\d')
                                AND try_cast(t AS DATE) IS NOT NULL FOR t IN texts]) THEN 'date'
            ELSE 'string' END AS inferred_type,
       len(texts) AS values_seen, len(records) - 1 - len(texts) AS missing
FROM seen
