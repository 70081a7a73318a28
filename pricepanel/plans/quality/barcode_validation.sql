SELECT product_id, gtin,
       CASE WHEN coalesce(gtin, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(gtin, '[0-9]{13}') THEN 'malformed'
            WHEN list_sum([try_cast(gtin[i] AS INT) * if(i % 2 = 0, 3, 1) FOR i IN range(1, 14)])
                 % 10 <> 0 THEN 'bad_check'
            ELSE 'valid' END AS status,
       (SELECT count(*) FROM products q
        WHERE q.gtin = p.gtin AND q.gtin <> '' AND q.product_id <> p.product_id) AS other_products,
       (SELECT count(*) FROM tax_flags WHERE tax_key = p.gtin AND tax_key <> '') AS flag_rows
FROM products p
