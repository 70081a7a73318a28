WITH kept AS (
    SELECT * FROM price_obs
    WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND observed_at IS NOT NULL
      AND amount > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, outlet_id, observed_at
                               ORDER BY received_at DESC, amount) = 1
), changes AS (
    SELECT *, max(observed_at) OVER (PARTITION BY product_id, outlet_id) AS last_seen_at
    FROM kept
    QUALIFY amount <> lag(amount) OVER (PARTITION BY product_id, outlet_id ORDER BY observed_at)
), spells AS (
    SELECT *, lead(observed_at) OVER (PARTITION BY product_id, outlet_id ORDER BY observed_at)
                  AS valid_to
    FROM changes
), counts AS (
    SELECT lower(rtrim(segment, ' ')) AS segment,
           (coalesce(valid_to, last_seen_at)::DATE - observed_at::DATE)::INT AS duration_days,
           count(valid_to) AS changed_count, count(*) - count(valid_to) AS censored_count
    FROM spells LEFT JOIN outlets USING (outlet_id)
    GROUP BY 1, 2
), at_risk AS (
    SELECT *, sum(changed_count + censored_count)
                  OVER (PARTITION BY segment ORDER BY duration_days DESC)::BIGINT AS at_risk_count
    FROM counts
)
SELECT segment, duration_days, at_risk_count, changed_count, censored_count,
       product(1 - changed_count / at_risk_count)
           OVER (PARTITION BY segment ORDER BY duration_days) AS survival
FROM at_risk
