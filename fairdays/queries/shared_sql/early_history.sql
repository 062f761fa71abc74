-- The history as the first of two star loads sees it.
SELECT * FROM ({{scored}})
WHERE run_date IS NULL OR run_date <= DATE '2025-07-10'
{{last_per_key}}
