WITH filed AS (
    SELECT product_id, year, month, 'barcode' AS kind, taxable = 1 AS taxed
    FROM products JOIN tax_flags ON tax_key = gtin
    UNION
    SELECT product_id, year, month, 'code', taxable = 1
    FROM products JOIN tax_flags ON tax_key = product_id
), dated AS (
    SELECT * FROM filed WHERE year IS NOT NULL AND month IS NOT NULL AND taxed IS NOT NULL
), opinions AS (
    SELECT * FROM dated
    UNION
    SELECT product_id, year, month, 'partner', partner_taxable = 1
    FROM dated JOIN partner_codes USING (product_id) JOIN partner_items USING (partner_code)
    WHERE partner_taxable IS NOT NULL
), verdicts AS (
    SELECT product_id, year, month, kind,
           CASE WHEN bool_and(taxed) THEN 'taxed' WHEN bool_or(taxed) THEN 'mixed'
                ELSE 'exempt' END AS verdict
    FROM opinions GROUP BY ALL
)
SELECT product_id, year, month, max(verdict) FILTER (kind = 'barcode') AS barcode_verdict,
       max(verdict) FILTER (kind = 'code') AS code_verdict,
       max(verdict) FILTER (kind = 'partner') AS partner_verdict
FROM verdicts
GROUP BY ALL
HAVING bool_or(verdict <> 'taxed') AND bool_or(verdict <> 'exempt')
