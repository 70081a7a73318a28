WITH cells AS (
    SELECT DISTINCT product_id, date_trunc('month', observed_at) AS month_start FROM price_obs
), lookups AS (
    SELECT *, product_id AS tax_key, false AS by_barcode FROM cells
    UNION ALL
    SELECT cells.*, gtin, true FROM cells JOIN products USING (product_id)
), in_force AS (
    SELECT product_id, month_start, taxable
    FROM lookups JOIN tax_flags USING (tax_key)
    WHERE taxable IS NOT NULL AND month BETWEEN 1 AND 12
      AND year::BIGINT * 12 + month <= year(month_start) * 12 + month(month_start)
    QUALIFY row_number() OVER (PARTITION BY product_id, month_start
                               ORDER BY year DESC, month DESC, by_barcode DESC, taxable DESC) = 1
)
SELECT o.product_id, outlet_id, amount, observed_at, taxable,
       amount::DOUBLE / if(taxable = 1, 1.18, 1) AS net_amount
FROM price_obs o
LEFT JOIN in_force f
    ON f.product_id = o.product_id AND month_start = date_trunc('month', observed_at)
