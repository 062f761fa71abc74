-- The highest ideal temperature, by default.
30
