WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), months AS (
    SELECT DISTINCT year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE observed_at IS NOT NULL
), cells AS (
    SELECT p.product_id, m.*, count(amount) AS observation_count,
           count(DISTINCT outlet_id) AS outlet_count, max(u.t) AS offered
    FROM products p
    JOIN months m ON true
    LEFT JOIN used u ON u.product_id = p.product_id AND u.t = m.t
    GROUP BY ALL
)
SELECT product_id, year, month, observation_count, outlet_count,
       CASE WHEN observation_count > 0 THEN 'offered'
            WHEN t BETWEEN min(offered) OVER product AND max(offered) OVER product THEN 'gap'
            WHEN t > max(offered) OVER product THEN 'gone'
            WHEN t < min(offered) OVER product THEN 'not_yet'
            ELSE 'never' END AS status,
       (t - max(offered) OVER (product ORDER BY t))::INT AS months_since_offered
FROM cells
WINDOW product AS (PARTITION BY product_id)
