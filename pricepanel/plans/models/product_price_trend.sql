WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), points AS (
    SELECT product_id, t - (SELECT max(t) + 1 FROM used) AS x, ln(median(amount::DOUBLE)) AS y
    FROM used GROUP BY product_id, t
)
SELECT product_id, count(*) AS month_count, exp(12 * regr_slope(y, x)) AS yearly_factor,
       exp(regr_intercept(y, x)) AS projected_amount
FROM points
GROUP BY product_id
HAVING count(*) >= 6
