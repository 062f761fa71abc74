WITH RECURSIVE links AS (SELECT city, other FROM ({{distances}}) WHERE distance_km <= 30),
reach AS (
    FROM links
    UNION
    SELECT reach.city, links.other FROM reach JOIN links ON links.city = reach.other),
areas AS (SELECT city, min(other) AS area, count(*) AS area_cities FROM reach GROUP BY city),
shares AS (
    SELECT area, avg(recommended::INT) AS area_share
    FROM areas JOIN ({{city_history}}) USING (city)
    GROUP BY area)
SELECT areas.*, area_share FROM areas LEFT JOIN shares USING (area)
