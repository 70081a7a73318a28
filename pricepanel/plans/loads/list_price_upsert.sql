WITH versions AS (
    SELECT *, false AS withdrawn FROM list_prices
    UNION ALL BY NAME SELECT * FROM list_price_revisions
)
SELECT list_code, year, month, factory_price, retail_price, revision_id
FROM versions
WHERE list_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY list_code, year, month
    ORDER BY issued_at DESC NULLS LAST, revision_id DESC, factory_price DESC NULLS LAST,
             retail_price DESC NULLS LAST) = 1
