WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), medians AS (
    SELECT product_id, year, month, t, median(amount::DOUBLE) AS market_median
    FROM used GROUP BY ALL
), entries AS (
    SELECT product_id, year::BIGINT * 12 + month - 1 AS listed, factory_price,
           factory_price::DOUBLE / units_per_pack AS factory_unit
    FROM list_prices JOIN crosswalk USING (list_code) JOIN products USING (product_id)
    WHERE factory_price > 0 AND month BETWEEN 1 AND 12 AND units_per_pack > 0
)
SELECT product_id, year, month, market_median, factory_unit,
       market_median / factory_unit AS markup, (t - listed)::INT AS list_age_months
FROM medians JOIN entries USING (product_id)
WHERE listed <= t
QUALIFY row_number() OVER (PARTITION BY product_id, t ORDER BY listed DESC, factory_price DESC) = 1
