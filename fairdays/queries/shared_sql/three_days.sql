-- The entries of a forecast that count by default.
24
