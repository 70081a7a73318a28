WITH unmatched (source_table, target_table, code) AS (
    SELECT 'price_obs', 'products', product_id FROM price_obs ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'price_obs', 'outlets', outlet_id
        FROM price_obs ANTI JOIN outlets USING (outlet_id)
    UNION ALL SELECT 'price_obs', 'outlet_groups', outlet_id
        FROM price_obs ANTI JOIN outlet_groups USING (outlet_id)
    UNION ALL SELECT 'crosswalk', 'products', product_id
        FROM crosswalk ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'crosswalk', 'list_prices', list_code
        FROM crosswalk ANTI JOIN list_prices USING (list_code)
    UNION ALL SELECT 'partner_codes', 'products', product_id
        FROM partner_codes ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'partner_codes', 'partner_items', partner_code
        FROM partner_codes ANTI JOIN partner_items USING (partner_code)
    UNION ALL SELECT 'products', 'conditions', condition_id::TEXT
        FROM products ANTI JOIN conditions USING (condition_id)
    UNION ALL SELECT 'tax_flags', 'products', tax_key
        FROM tax_flags
        ANTI JOIN products a ON a.product_id = tax_key
        ANTI JOIN products b ON b.gtin = tax_key
)
SELECT *, count(*) AS row_count FROM unmatched GROUP BY ALL
