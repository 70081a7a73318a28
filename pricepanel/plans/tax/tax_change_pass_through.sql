WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), flags AS (
    SELECT product_id, year::BIGINT * 12 + month - 1 AS t, taxable, by_barcode
    FROM (SELECT product_id, gtin AS tax_key, true AS by_barcode FROM products
          UNION ALL SELECT product_id, product_id, false FROM products)
    JOIN tax_flags USING (tax_key)
    WHERE taxable IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY product_id, year, month
                               ORDER BY by_barcode DESC, taxable DESC) = 1
), changes AS (
    SELECT product_id, t, taxable = 1 AS now_taxed
    FROM flags
    QUALIFY (taxable = 1) <> lag(taxable = 1) OVER (PARTITION BY product_id ORDER BY t)
)
SELECT c.product_id, (c.t // 12)::INT AS year, (c.t % 12 + 1)::INT AS month, now_taxed,
       count(*) FILTER (u.t < c.t) AS before_count,
       median(amount::DOUBLE) FILTER (u.t < c.t) AS before_median,
       count(*) FILTER (u.t >= c.t) AS after_count,
       median(amount::DOUBLE) FILTER (u.t >= c.t) AS after_median,
       after_median / before_median AS price_ratio
FROM changes c
LEFT JOIN used u ON u.product_id = c.product_id AND u.t BETWEEN c.t - 3 AND c.t + 2
GROUP BY c.product_id, c.t, now_taxed
