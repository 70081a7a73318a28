WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), sides AS (
    SELECT product_id, year, month,
           median(amount::DECIMAL(24, 5)) FILTER (lower(rtrim(segment, ' ')) = 'cadena') AS chains,
           median(amount::DECIMAL(24, 5)) FILTER (lower(rtrim(segment, ' ')) = 'independiente')
               AS independents
    FROM used JOIN outlets USING (outlet_id)
    GROUP BY ALL
)
SELECT condition_desc, year, month, count(*) AS product_count,
       count(*) FILTER (chains > independents) AS chain_dearer_count,
       median(chains::DOUBLE / independents::DOUBLE) AS median_ratio
FROM sides JOIN products USING (product_id) LEFT JOIN conditions USING (condition_id)
WHERE chains IS NOT NULL AND independents IS NOT NULL
GROUP BY ALL
