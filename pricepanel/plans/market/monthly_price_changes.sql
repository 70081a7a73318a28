WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), medians AS (
    SELECT product_id, year, month, t, count(*) AS observation_count,
           median(amount::DOUBLE) AS median_amount
    FROM used GROUP BY ALL
)
SELECT m.* EXCLUDE (t), m.median_amount / a.median_amount AS month_ratio,
       m.median_amount / b.median_amount AS year_ratio
FROM medians m
LEFT JOIN medians a ON a.product_id = m.product_id AND a.t = m.t - 1
LEFT JOIN medians b ON b.product_id = m.product_id AND b.t = m.t - 12
