WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), span AS (
    SELECT unnest(generate_series(min(t), max(t))) AS target FROM used
), standing AS (
    SELECT * FROM used JOIN span ON t BETWEEN target - 2 AND target
    QUALIFY row_number() OVER (PARTITION BY product_id, outlet_id, target
                               ORDER BY observed_at DESC, received_at DESC, amount) = 1
)
SELECT product_id, (target // 12)::INT AS year, (target % 12 + 1)::INT AS month,
       count(*) AS outlet_count, count(*) FILTER (t < target) AS carried_count,
       min(amount) AS min_amount, median(amount::DOUBLE) AS median_amount,
       max(amount) AS max_amount
FROM standing
GROUP BY product_id, target
