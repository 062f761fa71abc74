-- One row per entry. JSON text casts to a number only if it is one, without quotes.
SELECT response_id, position::INT AS position, lat, lon, run_date, fetched_at,
       try_cast((entry -> '$.dt')::VARCHAR AS DOUBLE) AS dt,
       make_timestamp(try_cast(dt * 1e6 AS BIGINT)) AS forecast_at,
       try_cast((entry -> '$.main.temp')::VARCHAR AS DOUBLE) AS temp,
       try_cast((entry -> '$.main.humidity')::VARCHAR AS DOUBLE) AS humidity,
       try_cast((entry -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
       coalesce(try_cast((entry -> '$.rain.3h')::VARCHAR AS DOUBLE), 0) AS rain,
       coalesce(try_cast((entry -> '$.visibility')::VARCHAR AS DOUBLE) / 1000, 10) AS visibility,
       entry ->> '$.weather[0].description' AS description
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
      FROM ({{responses}}))
