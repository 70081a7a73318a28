WITH members AS (
    SELECT DISTINCT outlet_id, family, subfamily FROM outlet_groups
    WHERE family IS NOT NULL AND subfamily IS NOT NULL
), market AS (
    SELECT family, subfamily, product_id, year(observed_at) * 12 + month(observed_at) AS t,
           median(amount::DECIMAL(28, 5)) AS price
    FROM price_obs JOIN members USING (outlet_id)
    WHERE amount > 0
    GROUP BY ALL
), listed AS (
    SELECT product_id, year::BIGINT * 12 + month AS t, max(factory_price) AS price
    FROM crosswalk JOIN list_prices USING (list_code)
    WHERE factory_price > 0 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), pairs AS (
    SELECT m.family, m.subfamily, (m.t - l.t)::INT AS lag_months,
           ((m.price - n.price) / n.price) / ((l.price - k.price) / k.price) AS ratio
    FROM listed l
    JOIN listed k ON k.product_id = l.product_id AND k.t = l.t - 1 AND k.price <> l.price
    JOIN market m ON m.product_id = l.product_id AND m.t - l.t BETWEEN 0 AND 6
    JOIN market n ON n.product_id = m.product_id AND n.family = m.family
        AND n.subfamily = m.subfamily AND n.t = m.t - 1
)
SELECT family, subfamily, lag_months, count(*) AS pair_count,
       count(*) FILTER (ratio > 0) AS followed_count, count(*) FILTER (ratio < 0) AS opposed_count,
       median(ratio) AS pass_through
FROM pairs
GROUP BY ALL
