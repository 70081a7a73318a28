WITH keyed AS (
    SELECT 'price_obs' AS table_name, [product_id, outlet_id, observed_at::TEXT] AS parts,
           [amount::TEXT, received_at::TEXT] AS rest FROM price_obs
    UNION ALL SELECT 'outlets', [outlet_id], [segment] FROM outlets
    UNION ALL SELECT 'outlet_groups', [outlet_id], [family, subfamily, department]
        FROM outlet_groups
    UNION ALL SELECT 'products', [product_id],
        [gtin, product_name, laboratory, active_ingredient, atc_class, atc1, atc1_desc, atc2,
         atc2_desc, atc3, atc3_desc, atc4, atc4_desc, atc5, atc5_desc, dosage_form, strength,
         units_per_pack::TEXT, condition_id::TEXT] FROM products
    UNION ALL SELECT 'conditions', [condition_id::TEXT], [condition_desc] FROM conditions
    UNION ALL SELECT 'crosswalk', [product_id], [list_code] FROM crosswalk
    UNION ALL SELECT 'list_prices', [list_code, year::TEXT, month::TEXT],
        [factory_price::TEXT, retail_price::TEXT] FROM list_prices
    UNION ALL SELECT 'tax_flags', [tax_key, year::TEXT, month::TEXT], [taxable::TEXT]
        FROM tax_flags
    UNION ALL SELECT 'partner_codes', [product_id], [partner_code] FROM partner_codes
    UNION ALL SELECT 'partner_items', [partner_code], [partner_desc, partner_taxable::TEXT]
        FROM partner_items
), per_key AS (
    SELECT table_name, list_count(parts) = len(parts) AS complete, count(*) AS n,
           count(DISTINCT rest) AS variants
    FROM keyed GROUP BY table_name, parts
), checked AS (
    SELECT unnest(['price_obs', 'outlets', 'outlet_groups', 'products', 'conditions', 'crosswalk',
                   'list_prices', 'tax_flags', 'partner_codes', 'partner_items']) AS table_name
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       coalesce(sum(n - variants), 0)::BIGINT AS surplus_copies,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys
FROM checked LEFT JOIN per_key USING (table_name)
GROUP BY table_name
