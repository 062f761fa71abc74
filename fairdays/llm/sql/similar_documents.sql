WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           list_distinct([array_to_string(words[i : i + 2], ' ')
                          FOR i IN range(1, 1 + greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
    FROM texts
), postings AS (
    SELECT serial, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.serial AS a, other.serial AS b
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.serial, other.serial, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached (serial, doc_id) AS (
    SELECT serial, doc_id FROM sets
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = serial
)
SELECT sets.doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT serial, min(doc_id) AS component_id FROM reached GROUP BY serial) USING (serial)
