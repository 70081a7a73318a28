WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), members AS (
    SELECT outlet_id, family, subfamily FROM outlet_groups
    WHERE family IS NOT NULL AND subfamily IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY family, subfamily) = 1
), joined AS (
    SELECT * FROM used JOIN members USING (outlet_id)
), own AS (
    SELECT product_id, family, subfamily, year, month, count(*) AS own_count,
           median(amount::DOUBLE) AS own_median
    FROM joined GROUP BY ALL
)
SELECT o.*, count(r.amount) AS rest_count, median(r.amount::DOUBLE) AS rest_median
FROM own o
LEFT JOIN joined r ON r.product_id = o.product_id AND r.family = o.family AND r.year = o.year
    AND r.month = o.month AND r.subfamily <> o.subfamily
GROUP BY ALL
