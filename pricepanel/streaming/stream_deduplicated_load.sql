SELECT DISTINCT product_id, outlet_id, amount, observed_at FROM price_obs
