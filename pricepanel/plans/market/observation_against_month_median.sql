SELECT product_id, outlet_id, amount, observed_at,
       median(amount::DOUBLE) OVER (PARTITION BY product_id, date_trunc('month', observed_at))
           AS month_median,
       amount::DOUBLE / nullif(month_median, 0) AS median_ratio
FROM price_obs
