WITH shares AS (
    SELECT city, month, count(*) FILTER (recommended) / count(*) AS share
    FROM ({{city_history}})
    GROUP BY ALL
    HAVING count(*) >= 20)
SELECT a.city, a.month, a.share, b.city AS alternative, b.share AS alternative_share, distance_km
FROM shares a
JOIN ({{distances}}) d ON d.city = a.city AND distance_km <= 50
JOIN shares b ON b.city = d.other AND b.month = a.month AND b.share > a.share
QUALIFY row_number() OVER (
    PARTITION BY a.city, a.month ORDER BY b.share DESC, distance_km, b.city) = 1
