WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), items AS (
    SELECT partner_code, max(partner_taxable) AS partner_taxable
    FROM partner_items WHERE partner_code IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT partner_code, year, month, count(*) AS n, median(amount::DOUBLE) AS gross_median
    FROM (SELECT DISTINCT * FROM partner_codes) JOIN used USING (product_id)
    GROUP BY partner_code, year, month
    QUALIFY row_number() OVER (PARTITION BY partner_code ORDER BY year DESC, month DESC) = 1
)
SELECT i.*, (SELECT count(DISTINCT product_id) FROM partner_codes c
             WHERE c.partner_code = i.partner_code) AS product_count,
       year, month, coalesce(n, 0) AS observation_count, gross_median,
       gross_median / if(partner_taxable = 1, 1.18, 1) AS net_median
FROM items i LEFT JOIN latest USING (partner_code)
