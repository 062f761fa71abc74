{{measures}}, ideal_temp, low_wind, low_rain, good_visibility, score, recommended
