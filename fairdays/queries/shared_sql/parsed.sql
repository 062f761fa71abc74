-- All observations, with null for NaN and for invalid times.
SELECT * REPLACE (
    {{parsed_times}},
    if(isnan(avg_temp), NULL, avg_temp) AS avg_temp,
    if(isnan(min_temp), NULL, min_temp) AS min_temp,
    if(isnan(max_temp), NULL, max_temp) AS max_temp,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
    if(isnan(visibility), NULL, visibility) AS visibility)
FROM observations
