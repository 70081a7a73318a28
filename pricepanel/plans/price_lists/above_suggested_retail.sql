WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), ceilings AS (
    SELECT product_id, t, units_per_pack,
           if(retail_price > 0, retail_price, factory_price::DECIMAL(28, 4) * 1.33) AS suggested
    FROM (SELECT DISTINCT product_id, t FROM used)
    JOIN products USING (product_id)
    JOIN crosswalk USING (product_id)
    JOIN list_prices USING (list_code)
    WHERE factory_price > 0 AND month BETWEEN 1 AND 12 AND year::BIGINT * 12 + month - 1 <= t
      AND units_per_pack > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, t
        ORDER BY year DESC, month DESC, factory_price DESC, retail_price DESC NULLS LAST) = 1
), compared AS (
    SELECT *, amount::DECIMAL(28, 4) * units_per_pack > suggested AS above
    FROM used JOIN ceilings USING (product_id, t)
)
SELECT outlet_id, year, count(*) AS compared_count, count(*) FILTER (above) AS above_count,
       avg(above::INT) AS above_share, count(DISTINCT product_id) FILTER (above) AS products_above
FROM compared
GROUP BY ALL
