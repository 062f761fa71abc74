SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (coalesce(len(entries), 0) = 0) AS failures,
       count(*) FILTER (len(entries) BETWEEN 1 AND 23) AS short_lists,
       count(*) FILTER (fetched_at::DATE > run_date) AS reruns
FROM ({{responses}})
GROUP BY ALL
