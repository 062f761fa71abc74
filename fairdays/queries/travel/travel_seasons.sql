WITH RECURSIVE good AS (
    SELECT city, least(ceil(dayofyear(observed_at) / 7), 52)::INT AS week, count(*) AS days,
           count(*) FILTER (recommended) AS good_days
    FROM ({{city_history}})
    GROUP BY ALL
    HAVING days >= 7 AND good_days >= days / 2),
walk AS (
    SELECT *, week AS first_week, 1 AS step
    FROM good g
    WHERE NOT EXISTS (FROM good p WHERE p.city = g.city AND p.week % 52 + 1 = g.week)
       OR (week = 1 AND (SELECT count(*) FROM good p WHERE p.city = g.city) = 52)
    UNION ALL
    SELECT g.*, first_week, step + 1
    FROM walk JOIN good g ON g.city = walk.city AND g.week = walk.week % 52 + 1
    WHERE step < 52)
SELECT city, first_week, arg_max(week, step) AS last_week, max(step) AS weeks,
       sum(good_days) / sum(days) AS share
FROM walk
GROUP BY city, first_week
