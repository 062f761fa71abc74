WITH labelled AS (FROM ({{per_feed}}) WHERE conditions IS NOT NULL)
SELECT d.conditions AS daily_label, a.conditions AS archive_label, count(*) AS pairs,
       pairs / sum(pairs) OVER (PARTITION BY daily_label) AS share,
       row_number() OVER (PARTITION BY daily_label ORDER BY pairs DESC, archive_label) = 1
           AS best_match
FROM labelled a JOIN labelled d USING (city, observed_at)
WHERE a.run_date IS NULL AND d.run_date IS NOT NULL
GROUP BY daily_label, archive_label
