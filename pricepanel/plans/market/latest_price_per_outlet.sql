WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
)
SELECT product_id, outlet_id, amount, observed_at, received_at,
       count(*) OVER series AS report_count,
       (max(observed_at::DATE) OVER () - observed_at::DATE)::INT AS age_days
FROM used
WINDOW series AS (PARTITION BY product_id, outlet_id)
QUALIFY row_number() OVER (series ORDER BY observed_at DESC, received_at DESC, amount) = 1
