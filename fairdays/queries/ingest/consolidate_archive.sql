WITH files AS (SELECT path, {{csv_columns}} FROM archive_shards WHERE suffix(path, '.csv')),
lines AS (
    SELECT path, header, n, [nullif(field, '') FOR field IN records[n]] AS texts,
           [CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN texts] AS numbers,
           texts[list_position(header, 'datetime')] AS date_text
    FROM (SELECT *, unnest(range(2, len(records) + 1)) AS n FROM files))
SELECT path, (n - 1)::INT AS row_no,
       texts[list_position(header, 'name')] AS name,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_cast(date_text AS DATE) END AS datetime,
       numbers[list_position(header, 'tempmax')] AS tempmax,
       numbers[list_position(header, 'tempmin')] AS tempmin,
       numbers[list_position(header, 'temp')] AS temp,
       numbers[list_position(header, 'humidity')] AS humidity,
       numbers[list_position(header, 'precip')] AS precip,
       numbers[list_position(header, 'windspeed')] AS windspeed,
       numbers[list_position(header, 'cloudcover')] AS cloudcover,
       numbers[list_position(header, 'visibility')] AS visibility,
       texts[list_position(header, 'conditions')] AS conditions,
       texts[list_position(header, 'description')] AS description
FROM lines
