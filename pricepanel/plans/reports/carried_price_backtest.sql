WITH dated AS (
    SELECT *, year(observed_at) * 12 + month(observed_at) - 1 AS t FROM price_obs
), counts AS (
    SELECT product_id, family, subfamily, t, amount, count(amount) AS n
    FROM dated JOIN products USING (product_id) JOIN outlet_groups USING (outlet_id)
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
    GROUP BY product_id, family, t, amount, ROLLUP (subfamily)
    HAVING family IS NOT NULL OR subfamily IS NOT NULL
), prices AS (
    SELECT 'list' AS measure, [list_code] AS series, year::BIGINT * 12 + month - 1 AS t,
           max(factory_price) AS price
    FROM list_prices
    WHERE list_code IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
    UNION ALL
    SELECT 'median', [target.product_id], target.t, median(amount::DECIMAL(28, 5))
    FROM (SELECT DISTINCT product_id, t FROM dated) target
    JOIN dated o ON o.product_id = target.product_id
        AND target.t - o.t BETWEEN 1 AND greatest(6, target.t % 12)
    JOIN outlets USING (outlet_id)
    WHERE lower(rtrim(segment, ' ')) IN ('cadena', 'independiente')
    GROUP BY ALL
    UNION ALL
    SELECT 'pick',
           [product_id, family, coalesce(subfamily, if(lower(rtrim(family, ' ')) = 'cadena',
                                                       'Resto Farmacias', 'Resto Clínicas'))],
           t, first(amount ORDER BY n, amount)
    FROM counts
    GROUP BY product_id, family, subfamily, t
), points AS (
    SELECT measure, series, t, min(price) AS price FROM prices WHERE price > 0 GROUP BY ALL
)
SELECT a.measure, (a.t - c.t)::INT AS age_months, count(*) AS trial_count,
       count(*) FILTER (c.price < a.price) AS too_low_count,
       count(*) FILTER (c.price > a.price) AS too_high_count,
       exp(avg(ln(c.price / a.price))) AS bias_ratio,
       exp(avg(abs(ln(c.price / a.price)))) AS error_factor
FROM points a JOIN points c ON c.measure = a.measure AND c.series = a.series AND c.t < a.t
GROUP BY ALL
