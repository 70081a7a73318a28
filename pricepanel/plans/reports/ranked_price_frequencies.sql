WITH kept AS (
    SELECT product_id, family, subfamily, amount,
           year(observed_at)::INT AS year, month(observed_at)::INT AS month
    FROM price_obs JOIN products USING (product_id) JOIN outlet_groups USING (outlet_id)
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
)
SELECT product_id, family, subfamily, year, month, amount, count(amount) AS frequency,
       row_number() OVER (PARTITION BY product_id, family, subfamily, year, month
                          ORDER BY count(amount), amount) AS price_rank
FROM kept
GROUP BY product_id, family, subfamily, year, month, amount
