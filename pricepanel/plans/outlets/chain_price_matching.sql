WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), chains AS (
    SELECT DISTINCT outlet_id, subfamily FROM outlet_groups
    WHERE lower(rtrim(family, ' ')) = 'cadena'
), modes AS (
    SELECT product_id, subfamily, year, month, amount
    FROM used JOIN chains USING (outlet_id)
    GROUP BY product_id, subfamily, year, month, amount
    QUALIFY row_number() OVER (PARTITION BY product_id, subfamily, year, month
                               ORDER BY count(*) DESC, amount) = 1
)
SELECT a.subfamily AS chain_a, b.subfamily AS chain_b, year, count(*) AS shared_count,
       count(*) FILTER (a.amount = b.amount) AS equal_count,
       count(*) FILTER (a.amount < b.amount) AS a_cheaper_count,
       count(*) FILTER (a.amount > b.amount) AS b_cheaper_count,
       avg((a.amount = b.amount)::INT) AS equal_share
FROM modes a JOIN modes b USING (product_id, year, month)
WHERE a.subfamily < b.subfamily
GROUP BY ALL
