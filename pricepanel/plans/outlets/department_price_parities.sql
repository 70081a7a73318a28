WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), members AS (
    SELECT DISTINCT outlet_id, lower(rtrim(department, ' ')) AS department
    FROM outlet_groups WHERE department IS NOT NULL
), prices AS (
    SELECT department, product_id, year, month, median(amount::DOUBLE) AS price
    FROM used JOIN members USING (outlet_id) GROUP BY ALL
)
SELECT d.department, year, count(*) AS matched_cells, count(DISTINCT product_id) AS product_count,
       exp(avg(ln(d.price / home.price))) AS parity
FROM prices d JOIN prices home USING (product_id, year, month)
WHERE home.department = 'lima'
GROUP BY ALL
