WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), modes AS (
    SELECT product_id, subfamily, year, month, amount
    FROM used JOIN (SELECT DISTINCT outlet_id, subfamily FROM outlet_groups) USING (outlet_id)
    WHERE subfamily IS NOT NULL
    GROUP BY product_id, subfamily, year, month, amount
    QUALIFY row_number() OVER (PARTITION BY product_id, subfamily, year, month
                               ORDER BY count(*) DESC, amount) = 1
)
SELECT * FROM modes
PIVOT (max(amount) FOR month IN (1 AS m01, 2 AS m02, 3 AS m03, 4 AS m04, 5 AS m05, 6 AS m06,
                                 7 AS m07, 8 AS m08, 9 AS m09, 10 AS m10, 11 AS m11, 12 AS m12))
