WITH marked AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER (
        PARTITION BY outlet_id ORDER BY observed_at) + INTERVAL 30 MINUTE, true) AS opens
    FROM price_obs
    WHERE outlet_id IS NOT NULL AND observed_at IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY outlet_id ORDER BY observed_at) AS visit
    FROM marked
)
SELECT outlet_id, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*) AS report_count, count(*) FILTER (coalesce(amount, 0) <= 0) AS unpriced_count
FROM numbered
GROUP BY outlet_id, visit
