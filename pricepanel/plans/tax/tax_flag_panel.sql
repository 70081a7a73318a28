WITH months AS (
    SELECT DISTINCT year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE observed_at IS NOT NULL
), flags AS (
    SELECT product_id, year::BIGINT * 12 + month - 1 AS t, taxable, by_barcode
    FROM (SELECT product_id, gtin AS tax_key, true AS by_barcode FROM products
          UNION ALL SELECT product_id, product_id, false FROM products)
    JOIN tax_flags USING (tax_key)
    WHERE taxable IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY product_id, year, month
                               ORDER BY by_barcode DESC, taxable DESC) = 1
)
SELECT p.product_id, m.year, m.month, f.taxable,
       CASE WHEN f.t IS NULL THEN 'none' WHEN f.t < m.t THEN 'earlier' WHEN f.t > m.t THEN 'later'
            WHEN by_barcode THEN 'barcode' ELSE 'code' END AS flag_source,
       abs(m.t - f.t)::INT AS months_away
FROM products p
JOIN months m ON true
LEFT JOIN (SELECT * FROM flags SEMI JOIN months USING (t)) f ON f.product_id = p.product_id
QUALIFY row_number() OVER (PARTITION BY p.product_id, m.t ORDER BY f.t > m.t, abs(m.t - f.t)) = 1
