SELECT product_id, outlet_id, amount, observed_at,
       max(amount) OVER (series ORDER BY observed_at) AS highest_so_far,
       min(amount) OVER (series ORDER BY observed_at DESC) AS lowest_from_here,
       coalesce(amount > max(amount) OVER (
           series ORDER BY observed_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), false) AS new_high
FROM price_obs
WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND observed_at IS NOT NULL
WINDOW series AS (PARTITION BY product_id, outlet_id)
