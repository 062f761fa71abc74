avg_temp, min_temp, max_temp, humidity, precipitation, wind_speed, visibility
