WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), accepted AS (
    SELECT * FROM used
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY product_id, outlet_id ORDER BY received_at, observed_at, amount
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT product_id, outlet_id, observed_at, received_at, amount,
       lag(observed_at) OVER series AS previous_observed_at,
       lag(amount) OVER series AS previous_amount
FROM accepted
WINDOW series AS (PARTITION BY product_id, outlet_id ORDER BY observed_at)
QUALIFY amount NOT BETWEEN 0.75 * previous_amount::DECIMAL(28, 4)
                       AND 1.25 * previous_amount::DECIMAL(28, 4)
