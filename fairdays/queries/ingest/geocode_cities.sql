SELECT city,
       arg_max(lat, response_id) FILTER (usable) AS lat,
       arg_max(lon, response_id) FILTER (usable) AS lon,
       count(*) AS responses,
       count(*) FILTER (usable IS NOT TRUE) AS failures,
       count(DISTINCT (lat, lon)) FILTER (usable) AS places
FROM ({{lookups}})
GROUP BY city
