WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
)
SELECT year, quarter(observed_at)::INT AS quarter,
       (5 - bit_count(grouping(atc1, atc2, atc3, atc4, atc5)))::INT AS class_level,
       atc1, atc2, atc3, atc4, atc5, count(DISTINCT product_id) AS product_count,
       count(DISTINCT laboratory) AS laboratory_count, count(*) AS observation_count,
       median(amount::DOUBLE) AS median_amount
FROM used JOIN products USING (product_id)
GROUP BY year, quarter, ROLLUP (atc1, atc2, atc3, atc4, atc5)
