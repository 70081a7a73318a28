WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), items AS (
    SELECT atc1, product_id, outlet_id, year, month, median(amount::DECIMAL(24, 5)) AS price
    FROM used JOIN products USING (product_id)
    WHERE atc1 IS NOT NULL
    GROUP BY ALL
), stepped AS (
    SELECT *, dense_rank() OVER (PARTITION BY atc1 ORDER BY year, month) AS step FROM items
), links AS (
    SELECT n.atc1, n.year, n.month, count(o.price) AS matched_items,
           coalesce(geomean(n.price::DOUBLE / o.price::DOUBLE), 1) AS link_ratio
    FROM stepped n
    LEFT JOIN stepped o ON o.product_id = n.product_id AND o.outlet_id = n.outlet_id
        AND o.step = n.step - 1 AND n.price BETWEEN 0.5 * o.price AND 2 * o.price
    GROUP BY n.atc1, n.year, n.month
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY atc1 ORDER BY year, month) AS price_index
FROM links
