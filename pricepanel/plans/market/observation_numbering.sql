WITH numbered AS (
    SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, outlet_id NULLS FIRST,
                              observed_at NULLS FIRST, received_at, amount NULLS FIRST) AS id, *
    FROM price_obs
)
SELECT id, row_number() OVER (PARTITION BY product_id ORDER BY id) AS product_row,
       row_number() OVER (PARTITION BY product_id, outlet_id ORDER BY id) AS series_row,
       * EXCLUDE (id)
FROM numbered
