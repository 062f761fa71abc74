-- Replacements that turn the two time columns from text into times, or into null.
CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
     THEN try_cast(extracted_at AS TIMESTAMP) END AS extracted_at,
CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
     THEN try_cast(observed_at AS TIMESTAMP) END AS observed_at
