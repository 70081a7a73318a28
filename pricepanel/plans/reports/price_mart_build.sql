WITH product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key
    FROM (SELECT product_id FROM products UNION SELECT product_id FROM price_obs)
    WHERE product_id IS NOT NULL
), outlet_keys AS (
    SELECT outlet_id, row_number() OVER (ORDER BY outlet_id) AS outlet_key
    FROM (SELECT outlet_id FROM outlets UNION SELECT outlet_id FROM price_obs)
    WHERE outlet_id IS NOT NULL
), days AS (
    SELECT observed_at::DATE AS date, product_id, outlet_id, count(*) AS observation_count,
           min(amount) AS min_amount, max(amount) AS max_amount,
           sum(amount)::DECIMAL(28, 4) AS amount_sum
    FROM price_obs
    GROUP BY ALL
)
SELECT date, coalesce(product_key, 0) AS product_key, coalesce(outlet_key, 0) AS outlet_key,
       product_id, atc1, outlet_id, segment,
       strftime(listed, '%W')::INT + (isodow(date_trunc('year', listed)) <> 1)::INT AS week,
       isodow(listed)::INT AS day_of_week, observation_count, min_amount, max_amount, amount_sum
FROM (SELECT *, if(year(date) BETWEEN 2020 AND 2030, date, NULL) AS listed FROM days)
LEFT JOIN product_keys USING (product_id)
LEFT JOIN products USING (product_id)
LEFT JOIN outlet_keys USING (outlet_id)
LEFT JOIN outlets USING (outlet_id)
