WITH months AS (
    SELECT DISTINCT year(observed_at)::INT AS year, month(observed_at)::INT AS month FROM price_obs
), targets AS (
    SELECT DISTINCT product_id, year(observed_at) AS year, month(observed_at) AS month
    FROM price_obs
), medians AS (
    SELECT t.product_id, t.year, t.month, median(o.amount::DOUBLE) AS market_unit
    FROM targets t
    JOIN price_obs o ON o.product_id = t.product_id
        AND (t.year - year(o.observed_at)) * 12 + t.month - month(o.observed_at)
            BETWEEN 1 AND greatest(6, t.month - 1)
    JOIN outlets e ON e.outlet_id = o.outlet_id
    WHERE lower(rtrim(e.segment, ' ')) IN ('cadena', 'independiente')
    GROUP BY ALL
), entries AS (
    SELECT product_id, list_code, year, month, factory_price::DOUBLE AS factory_price,
           coalesce(nullif(retail_price, 0), factory_price::DECIMAL(28, 4) * 1.33)::DOUBLE
               AS retail_price
    FROM crosswalk JOIN list_prices USING (list_code)
    WHERE factory_price <> 0
), joined AS (
    SELECT c.product_id, c.list_code, m.year, m.month, l.factory_price, l.retail_price,
           l.list_code AS priced_under, make_date(l.year, l.month, 1) AS list_month,
           if(d.market_unit IS NULL, NULL, make_date(d.year, d.month, 1)) AS median_month,
           coalesce(b.taxable, k.taxable) AS taxable
    FROM crosswalk c
    JOIN products p ON p.product_id = c.product_id
    JOIN months m ON true
    LEFT JOIN entries l ON l.product_id = c.product_id AND l.year = m.year AND l.month = m.month
    LEFT JOIN medians d ON d.product_id = c.product_id AND d.year = m.year AND d.month = m.month
    LEFT JOIN tax_flags b ON b.tax_key = p.gtin AND b.year = m.year AND b.month = m.month
    LEFT JOIN tax_flags k ON k.tax_key = p.product_id AND k.year = m.year AND k.month = m.month
), numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY product_id, year NULLS FIRST, month, list_code NULLS FIRST,
                 factory_price NULLS FIRST, retail_price, taxable NULLS FIRST, priced_under) AS id
    FROM joined
), carried AS (
    SELECT id, row_number() OVER so_far AS product_row, product_id, list_code, year, month,
           last_value(priced_under IGNORE NULLS) OVER so_far AS priced_under,
           max(list_month) OVER so_far AS list_month, max(median_month) OVER so_far AS median_month,
           last_value(taxable IGNORE NULLS) OVER so_far AS taxable,
           max(if(numbered.taxable IS NULL, NULL, make_date(year, month, 1))) OVER so_far
               AS flag_month
    FROM numbered
    WINDOW so_far AS (PARTITION BY product_id ORDER BY id)
)
SELECT r.* EXCLUDE (product_row, taxable, flag_month), s.taxable,
       s.taxable IS NOT NULL AND s.product_id <> r.product_id AS flag_borrowed,
       if(s.taxable IS NULL, NULL, s.product_id) AS flag_product, s.flag_month
FROM carried r
ASOF LEFT JOIN (SELECT * FROM carried WHERE taxable IS NOT NULL OR product_row = 13) s
    ON r.id <= s.id
