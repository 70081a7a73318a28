WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), sides AS (
    SELECT outlet_id, bool_or(lower(rtrim(subfamily, ' ')) = 'sanna') AS own
    FROM outlet_groups
    WHERE lower(rtrim(department, ' ')) = 'lima' AND subfamily IS NOT NULL
    GROUP BY ALL
), joined AS (
    SELECT *, quarter(observed_at)::INT AS quarter,
           median(if(own, amount::DECIMAL(24, 5), NULL))
               OVER (PARTITION BY product_id, year, quarter(observed_at)) AS own_price
    FROM used JOIN sides USING (outlet_id)
)
SELECT product_id, year, quarter, count(*) FILTER (own) AS own_count,
       count(*) FILTER (NOT own) AS peer_count, max(own_price)::DOUBLE AS own_median,
       median(amount::DOUBLE) FILTER (NOT own) AS peer_median,
       own_median / peer_median AS price_ratio,
       count(*) FILTER (NOT own AND amount < own_price) AS cheaper_peer_count
FROM joined
GROUP BY product_id, year, quarter
HAVING own_count > 0 AND peer_count > 0
