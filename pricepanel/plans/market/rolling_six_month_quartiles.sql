WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), span AS (
    SELECT unnest(generate_series(min(t), max(t))) AS target FROM used
)
SELECT product_id, (target // 12)::INT AS year, (target % 12 + 1)::INT AS month,
       count(*) AS price_count, quantile_cont(amount::DOUBLE, 0.25) AS lower_quartile,
       median(amount::DOUBLE) AS median_amount,
       quantile_cont(amount::DOUBLE, 0.75) AS upper_quartile
FROM used JOIN span ON t BETWEEN target - 6 AND target - 1
GROUP BY product_id, target
