SELECT year(observed_at)::INT AS year, month(observed_at)::INT AS month, count(*) AS row_count,
       count(DISTINCT product_id) AS product_count, sum(amount)::DECIMAL(28, 4) AS amount_sum,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM price_obs
GROUP BY ALL
