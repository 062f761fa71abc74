-- The 21 columns of a scored observation, from those of a raw one.
city, extracted_at, observed_at, {{measures}}, conditions,
{{calendar_columns}},
(avg_temp BETWEEN 20 AND {{warmest}}) IS TRUE AS ideal_temp,
(wind_speed < 20) IS TRUE AS low_wind,
(precipitation < 5) IS TRUE AS low_rain,
(visibility > 5) IS TRUE AS good_visibility,
30 * (ideal_temp::INT + low_rain::INT) + 20 * (low_wind::INT + good_visibility::INT) AS score,
score = 100 AS recommended
