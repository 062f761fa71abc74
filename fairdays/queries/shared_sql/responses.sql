-- Each forecast response once, with its first entries.
SELECT DISTINCT *,
       CASE WHEN json_valid(payload) THEN json_extract(payload, '$.list[*]')[1:{{three_days}}] END AS entries
FROM forecast_responses
