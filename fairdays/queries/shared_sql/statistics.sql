-- Descriptive statistics of a column named value.
count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
quantile_cont(value, 0.75) AS q3, max(value) AS maximum
