WITH texts AS (
    SELECT row_number() OVER () AS serial, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), numbered AS MATERIALIZED (
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM numbered
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT serial, width,
           unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM numbered
    JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT serial,
           count(DISTINCT word) AS n_hit,
           count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT serial, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
          FROM stretches JOIN windows USING (width, passage))
    GROUP BY serial
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       hits.serial IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (serial)
WHERE NOT is_item
