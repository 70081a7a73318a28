WITH months AS (
    SELECT DISTINCT year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE observed_at IS NOT NULL
), counts AS (
    SELECT p.product_id, m.year, m.month,
           (SELECT count(*) FROM crosswalk c WHERE c.product_id = p.product_id) AS crosswalk_rows,
           (SELECT count(*) FROM crosswalk c JOIN list_prices l USING (list_code)
            WHERE c.product_id = p.product_id AND l.year = m.year AND l.month = m.month
              AND factory_price <> 0) AS price_matches,
           (SELECT count(*) FROM tax_flags f
            WHERE tax_key = p.gtin AND f.year = m.year AND f.month = m.month) AS barcode_flags,
           (SELECT count(*) FROM tax_flags f
            WHERE tax_key = p.product_id AND f.year = m.year AND f.month = m.month) AS code_flags
    FROM products p JOIN months m ON true
)
SELECT *, crosswalk_rows * greatest(price_matches, 1) * greatest(barcode_flags, 1)
              * greatest(code_flags, 1) AS report_rows
FROM counts
WHERE report_rows > 1
