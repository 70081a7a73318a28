SELECT o.*,
       CASE WHEN o.product_id IS NULL OR o.outlet_id IS NULL THEN 'missing_key'
            WHEN observed_at IS NULL THEN 'missing_time'
            WHEN observed_at > received_at THEN 'future_time'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount <= 0 THEN 'nonpositive_amount'
            WHEN o.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN o.outlet_id NOT IN (SELECT outlet_id FROM outlets) THEN 'unknown_outlet'
       END AS reason
FROM price_obs o
WHERE reason IS NOT NULL
