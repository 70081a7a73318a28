WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), standing AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (PARTITION BY product_id, outlet_id
                               ORDER BY observed_at DESC, received_at DESC, amount) = 1
), members AS (
    SELECT DISTINCT outlet_id, lower(rtrim(department, ' ')) AS department
    FROM outlet_groups WHERE department IS NOT NULL
)
SELECT product_id, department,
       row_number() OVER (PARTITION BY product_id, department ORDER BY amount, outlet_id)::INT
           AS price_rank,
       outlet_id, amount, observed_at
FROM standing JOIN members USING (outlet_id)
QUALIFY price_rank <= 3
