WITH entries AS (
    SELECT product_id, gtin, list_code, year, month, factory_price::DOUBLE AS factory,
           coalesce(nullif(retail_price, 0)::DOUBLE, factory_price::DOUBLE * 1.33) AS retail,
           nullif(units_per_pack, 0) AS units, coalesce(retail_price, 0) = 0 AS retail_imputed
    FROM crosswalk JOIN products USING (product_id) JOIN list_prices USING (list_code)
    WHERE factory_price <> 0
)
SELECT product_id, gtin, list_code, year, month, factory AS factory_price, retail AS retail_price,
       factory / units AS factory_unit, retail / units AS retail_unit, retail_imputed
FROM entries
