-- The distance between the current places of every two cities.
WITH places AS (
    SELECT city, radians(arg_max(lat, response_id)) AS lat, radians(arg_max(lon, response_id)) AS lon
    FROM ({{lookups}}) WHERE usable GROUP BY city)
SELECT a.city, b.city AS other,
       2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS distance_km
FROM places a, places b
