WITH mentions AS (
    SELECT product_id, 'catalogue' AS kind FROM products
    UNION ALL BY NAME SELECT product_id, 'observation' AS kind FROM price_obs
    UNION ALL BY NAME SELECT * FROM crosswalk
    UNION ALL BY NAME SELECT * FROM partner_codes
)
SELECT product_id, count(*) FILTER (kind = 'catalogue') > 0 AS in_catalogue,
       count(*) FILTER (kind = 'observation') AS observation_count,
       count(DISTINCT list_code) AS list_code_count,
       count(DISTINCT partner_code) AS partner_code_count
FROM mentions
WHERE product_id IS NOT NULL
GROUP BY product_id
