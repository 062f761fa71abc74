-- Each daily file, split and judged.
SELECT path, run_date, {{csv_columns}},
       [name FOR name IN ['ville', 'date_observation', 'temperature_moy', 'precipitation',
                          'vent_moyen'] IF NOT list_contains(header, name)] AS lacking,
       CASE WHEN NOT string_split(path, '/')[-1] GLOB 'weather_*.csv' THEN 'ignored'
            WHEN header IS NULL
              OR list_max([len(record) FOR record IN records]) > len(header)
              OR list_max([len(regexp_extract_all(line, '"')) % 2 FOR line IN lines]) = 1
            THEN 'unreadable'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'loaded' END AS status
FROM raw_files
