-- The highest ideal temperature after recalibrating.
28
