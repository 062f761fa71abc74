-- Each coefficient is the slope on its own term once the other term is regressed out of it.
WITH points AS (
    SELECT city, avg_temp AS y, 2 * pi() * dayofyear(observed_at) / 365.25 AS w,
           cos(w) AS c, sin(w) AS s
    FROM ({{city_history}})
    WHERE avg_temp BETWEEN -90 AND 60
    QUALIFY count(DISTINCT month) OVER (PARTITION BY city) = 12),
overlap AS (
    SELECT city, regr_slope(c, s) AS c_on_s, regr_slope(s, c) AS s_on_c FROM points GROUP BY city),
fits AS (
    SELECT city, regr_slope(y, c - c_on_s * s) AS cos_coef, regr_slope(y, s - s_on_c * c) AS sin_coef
    FROM points JOIN overlap USING (city)
    GROUP BY city)
SELECT city, count(*) AS days, avg(y - cos_coef * c - sin_coef * s) AS level, cos_coef, sin_coef,
       sqrt(cos_coef ^ 2 + sin_coef ^ 2) AS amplitude,
       stddev_pop(y - cos_coef * c - sin_coef * s) AS rmse
FROM points JOIN fits USING (city)
GROUP BY city, cos_coef, sin_coef
