WITH kept AS (
    SELECT product_id, family, subfamily, amount,
           year(observed_at)::INT AS year, month(observed_at)::INT AS month
    FROM price_obs JOIN products USING (product_id) JOIN outlet_groups USING (outlet_id)
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
), counts AS (
    SELECT product_id, family, subfamily, year, month, amount, count(amount) AS n
    FROM kept
    GROUP BY product_id, family, year, month, amount, ROLLUP (subfamily)
    HAVING family IS NOT NULL OR subfamily IS NOT NULL
), picks AS (
    SELECT DISTINCT product_id, family, year, month, first(amount ORDER BY n, amount) AS amount,
           coalesce(c.subfamily, if(lower(rtrim(family, ' ')) = 'cadena',
                                    'Resto Farmacias', 'Resto Clínicas')) AS subfamily
    FROM counts c
    GROUP BY product_id, family, c.subfamily, year, month
), months AS (
    SELECT DISTINCT year(observed_at)::INT AS year, month(observed_at)::INT AS month FROM price_obs
), joined AS (
    SELECT s.*, m.*, p.active_ingredient, c.partner_code, i.partner_desc, i.partner_taxable,
           coalesce(b.taxable, k.taxable) AS market_taxable, a.amount,
           a.family AS pick_family
    FROM (SELECT DISTINCT product_id, family, subfamily FROM picks) s
    JOIN products p ON p.product_id = s.product_id
    JOIN months m ON true
    LEFT JOIN picks a ON a.product_id = s.product_id AND a.subfamily = s.subfamily
        AND a.year = m.year AND a.month = m.month
    LEFT JOIN partner_codes c ON c.product_id = s.product_id
    LEFT JOIN partner_items i ON i.partner_code = c.partner_code
    LEFT JOIN tax_flags b ON b.tax_key = p.gtin AND b.year = m.year AND b.month = m.month
    LEFT JOIN tax_flags k ON k.tax_key = p.product_id AND k.year = m.year AND k.month = m.month
), ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY product_id, family NULLS FIRST, subfamily, year NULLS FIRST, month,
                 partner_code NULLS FIRST, partner_desc NULLS FIRST, partner_taxable NULLS FIRST,
                 market_taxable NULLS FIRST, amount NULLS FIRST, pick_family NULLS FIRST) AS id
    FROM joined
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS product_row,
           row_number() OVER (PARTITION BY product_id, subfamily ORDER BY id) AS series_row
    FROM ordered
), aged AS (
    SELECT r.family, r.subfamily, r.year, r.month, a.amount IS NULL AS empty,
           if(a.amount IS NOT NULL AND a.pick_family IS NOT DISTINCT FROM r.family,
              (r.year - a.year) * 12 + r.month - a.month, NULL) AS age
    FROM numbered r
    ASOF JOIN (SELECT * FROM numbered WHERE amount IS NOT NULL OR series_row = 1) a ON r.id >= a.id
)
SELECT family, subfamily, year, month, count(*) FILTER (age = 0) AS fresh_rows,
       count(*) FILTER (age > 0) AS carried_rows,
       count(*) FILTER (NOT empty) - count(*) FILTER (age >= 0) AS borrowed_rows,
       count(*) FILTER (empty) AS empty_rows, max(age) FILTER (age >= 0) AS oldest_months
FROM aged
GROUP BY ALL
