QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY row_id DESC) = 1
