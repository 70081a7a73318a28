SELECT p.product_id, m.year, m.month, coalesce(b.taxable, k.taxable) AS taxable
FROM products p
JOIN (SELECT DISTINCT year, month FROM tax_flags WHERE month BETWEEN 1 AND 12) m ON true
LEFT JOIN tax_flags b ON b.tax_key = p.gtin AND b.year = m.year AND b.month = m.month
LEFT JOIN tax_flags k ON k.tax_key = p.product_id AND k.year = m.year AND k.month = m.month
WHERE b.tax_key IS NOT NULL OR k.tax_key IS NOT NULL
