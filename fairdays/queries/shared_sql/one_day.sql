-- The entries of a forecast that make up one day.
8
