WITH per_feed AS ({{per_feed}}),
verdicts AS (
    SELECT city, a.recommended AS measured, d.recommended AS delivered,
           (d.ideal_temp AND d.good_visibility AND d.wind_speed * 3.6 < 20
            AND d.precipitation / 3 < 5) IS TRUE AS converted
    FROM per_feed a JOIN per_feed d USING (city, observed_at)
    WHERE a.run_date IS NULL AND d.run_date IS NOT NULL)
SELECT city, units, count(*) AS pairs,
       count(*) FILTER (promised AND NOT measured) AS false_promises,
       count(*) FILTER (measured AND NOT promised) AS missed_days,
       avg((promised = measured)::INT) AS agreement
FROM verdicts UNPIVOT (promised FOR units IN (delivered, converted))
GROUP BY ALL
