WITH RECURSIVE codes AS (
    SELECT * FROM (
        SELECT product_id, 'barcode' AS kind, gtin AS code FROM products
        UNION SELECT product_id, 'list', list_code FROM crosswalk
        UNION SELECT product_id, 'partner', partner_code FROM partner_codes
    ) SEMI JOIN products USING (product_id)
    WHERE code <> ''
), edges AS (
    SELECT a.product_id AS here, b.product_id AS there FROM codes a JOIN codes b USING (kind, code)
), reach (product_id, other) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT product_id, there FROM reach JOIN edges ON here = other
), clusters AS (
    SELECT product_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT code) FROM clusters m JOIN codes USING (product_id)
           WHERE m.cluster_id = c.cluster_id AND kind = 'list') AS list_code_count
FROM clusters c
