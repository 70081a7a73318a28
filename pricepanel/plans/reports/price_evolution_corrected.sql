WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), classified AS (
    SELECT outlet_id, family, subfamily
    FROM outlet_groups
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
      AND family IS NOT NULL
), members AS (
    SELECT * FROM classified
    UNION
    SELECT outlet_id, family,
           if(lower(rtrim(family, ' ')) = 'cadena', 'Resto Farmacias', 'Resto Clínicas')
    FROM classified
), picks AS (
    SELECT product_id, family, subfamily, t, amount, t AS picked
    FROM used JOIN members USING (outlet_id) JOIN products USING (product_id)
    GROUP BY product_id, family, subfamily, t, amount
    QUALIFY row_number() OVER (PARTITION BY product_id, family, subfamily, t
                               ORDER BY count(*) DESC, amount) = 1
), months AS (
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
), filled AS (
    SELECT product_id, family, subfamily, year, month,
           last_value(amount IGNORE NULLS) OVER so_far AS gross_amount,
           (t - max(picked) OVER so_far)::INT AS age_months,
           last_value(taxable IGNORE NULLS) OVER so_far AS taxable
    FROM (SELECT DISTINCT product_id, family, subfamily FROM picks)
    JOIN months ON true
    LEFT JOIN picks USING (product_id, family, subfamily, t)
    LEFT JOIN flags USING (product_id, t)
    WINDOW so_far AS (PARTITION BY product_id, family, subfamily ORDER BY t)
)
SELECT *, gross_amount::DOUBLE / if(taxable = 1, 1.18, 1) AS net_amount FROM filled
