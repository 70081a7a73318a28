SELECT observed_at::DATE AS observed_date, lower(rtrim(segment, ' ')) AS segment, atc1,
       count(*) AS report_count, count(*) FILTER (amount > 0) AS priced_count,
       min(amount) FILTER (amount > 0) AS min_amount,
       max(amount) FILTER (amount > 0) AS max_amount,
       (sum(amount) FILTER (amount > 0))::DECIMAL(28, 4) AS amount_sum,
       count(*) FILTER (received_at > observed_at + INTERVAL 24 HOUR) AS late_count
FROM price_obs LEFT JOIN outlets USING (outlet_id) LEFT JOIN products USING (product_id)
WHERE observed_at IS NOT NULL
GROUP BY 1, 2, 3
