WITH kept AS (
    SELECT product_id, family, subfamily, amount,
           year(observed_at)::INT AS year, month(observed_at)::INT AS month
    FROM price_obs JOIN products USING (product_id) JOIN outlet_groups USING (outlet_id)
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
), counts AS (
    SELECT product_id, family, year, month, amount, count(amount) AS n
    FROM kept WHERE family IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT product_id, family, year, month, sum(n)::BIGINT AS price_count,
       first(amount ORDER BY n, amount) AS rarest_amount,
       first(amount ORDER BY n DESC, amount) AS modal_amount
FROM counts
GROUP BY ALL
