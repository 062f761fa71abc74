-- The factor from m/s to km/h.
3.6::DOUBLE
