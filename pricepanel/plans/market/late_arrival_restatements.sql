WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), marked AS (
    SELECT *, date_trunc('month', received_at) > date_trunc('month', observed_at) AS late,
           amount::DECIMAL(24, 5) AS price
    FROM used
)
SELECT product_id, year, month, count(*) FILTER (NOT late) AS on_time_count,
       count(*) FILTER (late) AS late_count,
       (median(price) FILTER (NOT late))::DOUBLE AS median_at_close,
       median(price)::DOUBLE AS final_median,
       median(price) FILTER (NOT late) IS DISTINCT FROM median(price) AS restated,
       (max(received_at::DATE - observed_at::DATE) FILTER (late))::INT AS max_delay_days
FROM marked
GROUP BY product_id, year, month
HAVING bool_or(late)
