WITH targets AS (
    SELECT DISTINCT product_id, year(observed_at)::INT AS year, month(observed_at)::INT AS month
    FROM price_obs
)
SELECT t.*, count(*) AS price_count, median(amount::DOUBLE) AS median_amount,
       max(received_at) AS last_received_at
FROM targets t
JOIN price_obs o ON o.product_id = t.product_id
    AND (t.year - year(observed_at)) * 12 + t.month - month(observed_at)
        BETWEEN 1 AND greatest(6, t.month - 1)
JOIN outlets USING (outlet_id)
WHERE lower(rtrim(segment, ' ')) IN ('cadena', 'independiente') AND amount IS NOT NULL
GROUP BY ALL
