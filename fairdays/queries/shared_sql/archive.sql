-- The archive with null for NaN.
SELECT * REPLACE (
    if(isnan(tempmax), NULL, tempmax) AS tempmax,
    if(isnan(tempmin), NULL, tempmin) AS tempmin,
    if(isnan(temp), NULL, temp) AS temp,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(precip), NULL, precip) AS precip,
    if(isnan(windspeed), NULL, windspeed) AS windspeed,
    if(isnan(cloudcover), NULL, cloudcover) AS cloudcover,
    if(isnan(visibility), NULL, visibility) AS visibility)
FROM archive_days
