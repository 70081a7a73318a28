WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), span AS (
    SELECT unnest(generate_series(min(year(observed_at) * 12 + month(observed_at) - 1),
                                  max(year(observed_at) * 12 + month(observed_at) - 1))) AS t
    FROM price_obs
), pairs AS (
    SELECT DISTINCT product_id, list_code, if(units_per_pack > 0, units_per_pack, NULL) AS units
    FROM crosswalk JOIN products USING (product_id)
    WHERE list_code IS NOT NULL
), listed AS (
    SELECT p.*, t, factory_price::DOUBLE AS factory_price,
           coalesce(nullif(retail_price, 0), factory_price::DECIMAL(28, 4) * 1.33)::DOUBLE
               AS retail_price
    FROM pairs p
    JOIN span ON true
    LEFT JOIN (SELECT * FROM list_prices WHERE factory_price > 0 AND month BETWEEN 1 AND 12) l
        ON l.list_code = p.list_code AND l.year::BIGINT * 12 + l.month - 1 <= t
    QUALIFY row_number() OVER (
        PARTITION BY product_id, p.list_code, t
        ORDER BY l.year DESC, l.month DESC, l.factory_price DESC, l.retail_price DESC) = 1
), medians AS (
    SELECT product_id, s.t, median(amount::DOUBLE) AS market
    FROM used u
    JOIN outlets USING (outlet_id)
    JOIN span s ON u.t BETWEEN s.t - 6 AND s.t - 1
    WHERE lower(rtrim(segment, ' ')) IN ('cadena', 'independiente')
    GROUP BY ALL
), flags AS (
    SELECT product_id, year::BIGINT * 12 + month - 1 AS t, taxable, by_barcode
    FROM (SELECT product_id, gtin AS tax_key, true AS by_barcode FROM products
          UNION ALL SELECT product_id, product_id, false FROM products)
    JOIN tax_flags USING (tax_key)
    WHERE taxable IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY product_id, year, month
                               ORDER BY by_barcode DESC, taxable DESC) = 1
), filled AS (
    SELECT l.*, last_value(market IGNORE NULLS) OVER earlier AS market,
           coalesce(last_value(taxable IGNORE NULLS) OVER earlier,
                    last_value(taxable IGNORE NULLS) OVER later) AS taxable
    FROM listed l LEFT JOIN medians USING (product_id, t) LEFT JOIN flags USING (product_id, t)
    WINDOW earlier AS (PARTITION BY product_id, list_code ORDER BY t),
           later AS (PARTITION BY product_id, list_code ORDER BY t DESC)
)
SELECT product_id, list_code, (t // 12)::INT AS year, (t % 12 + 1)::INT AS month,
       factory_price, factory_price / units / if(taxable = 1, 1.18, 1) AS factory_unit,
       retail_price, retail_price / units / if(taxable = 1, 1.18, 1) AS retail_unit,
       market / if(taxable = 1, 1.18, 1) AS market_unit, taxable
FROM filled
