SELECT revision_id, product_id, list_code, issued_at, factory_price, count(*) AS observation_count,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM list_price_revisions WHERE NOT withdrawn AND factory_price > 0)
JOIN (SELECT DISTINCT * FROM crosswalk) USING (list_code)
JOIN price_obs USING (product_id)
WHERE amount > 0 AND observed_at >= issued_at AND observed_at < issued_at + INTERVAL 7 DAY
GROUP BY ALL
