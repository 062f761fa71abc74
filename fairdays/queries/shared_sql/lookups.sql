-- Each place lookup once, with the coordinates of its first candidate if it has both.
SELECT DISTINCT response_id, city,
       CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
       json_type(body, '$[0].lat') IN ({{json_numbers}})
           AND json_type(body, '$[0].lon') IN ({{json_numbers}}) AS usable,
       CASE WHEN usable THEN (body ->> '$[0].lat')::DOUBLE END AS lat,
       CASE WHEN usable THEN (body ->> '$[0].lon')::DOUBLE END AS lon
FROM geocode_responses
