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
)
SELECT product_id, gtin, family, subfamily, amount, year, month
FROM picks JOIN products USING (product_id)
