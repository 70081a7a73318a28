WITH competitors AS (
    SELECT * FROM outlet_groups
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
), counts AS (
    SELECT product_id, family, subfamily, year, month, amount, count(amount) AS n
    FROM (SELECT *, year(observed_at) AS year, month(observed_at) AS month FROM price_obs)
    JOIN products USING (product_id) JOIN competitors USING (outlet_id)
    GROUP BY product_id, family, year, month, amount, ROLLUP (subfamily)
    HAVING family IS NOT NULL OR subfamily IS NOT NULL
), picks AS (
    SELECT DISTINCT product_id, family, year, month, first(amount ORDER BY n, amount) AS amount,
           coalesce(c.subfamily, if(lower(rtrim(family, ' ')) = 'cadena',
                                    'Resto Farmacias', 'Resto Clínicas')) AS subfamily
    FROM counts c
    GROUP BY product_id, family, c.subfamily, year, month
), series AS (
    SELECT DISTINCT product_id, family, subfamily FROM picks
), panel AS (
    SELECT * FROM series
    JOIN (SELECT DISTINCT year(observed_at) AS year, month(observed_at) AS month FROM price_obs)
        ON true
), report AS (
    SELECT s.product_id, row_number() OVER (ORDER BY s.product_id) AS id
    FROM panel s
    JOIN products p ON p.product_id = s.product_id
    LEFT JOIN picks a ON a.product_id = s.product_id AND a.subfamily = s.subfamily
        AND a.year = s.year AND a.month = s.month
    LEFT JOIN partner_codes c ON c.product_id = s.product_id
    LEFT JOIN partner_items i ON i.partner_code = c.partner_code
    LEFT JOIN tax_flags b ON b.tax_key = p.gtin AND b.year = s.year AND b.month = s.month
    LEFT JOIN tax_flags k ON k.tax_key = p.product_id AND k.year = s.year AND k.month = s.month
), observed AS (
    SELECT product_id AS code, count(*) AS observation_rows,
           count(*) FILTER ((product_id IN (SELECT product_id FROM products)
               AND outlet_id IN (SELECT outlet_id FROM competitors)) IS NOT TRUE) AS unused_rows
    FROM price_obs
    GROUP BY product_id
)
SELECT code AS product_id, observation_rows, unused_rows,
       (SELECT count(subfamily) FROM counts c WHERE c.product_id = code) AS subfamily_price_rows,
       (SELECT count(*) FROM counts c WHERE c.product_id = code AND subfamily IS NULL)
           AS family_price_rows,
       (SELECT count(*) FROM picks p WHERE p.product_id = code) AS pick_rows,
       (SELECT count(*) FROM picks p WHERE p.product_id = code AND amount IS NULL)
           AS blank_pick_rows,
       (SELECT count(*) FROM series s WHERE s.product_id = code) AS series_rows,
       (SELECT count(*) FROM panel p WHERE p.product_id = code) AS panel_rows,
       (SELECT count(*) FROM report r WHERE r.product_id = code) AS report_rows,
       (SELECT min(id) FROM report r WHERE r.product_id = code) AS first_id,
       (SELECT max(id) FROM report r WHERE r.product_id = code) AS last_id
FROM observed
