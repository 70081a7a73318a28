WITH latest AS (
    SELECT * FROM list_price_revisions
    QUALIFY row_number() OVER (PARTITION BY list_code, year, month
                               ORDER BY issued_at DESC, revision_id DESC) = 1
), matched AS (
    SELECT l.*, r.factory_price AS new_factory, r.retail_price AS new_retail,
           coalesce(l.factory_price, 0) = 0
               AND coalesce(NOT r.withdrawn AND r.factory_price > 0, false) AS updated
    FROM list_prices l LEFT JOIN latest r USING (list_code, year, month)
)
SELECT list_code, year, month, if(updated, new_factory, factory_price) AS factory_price,
       if(updated, new_retail, retail_price) AS retail_price, updated
FROM matched
