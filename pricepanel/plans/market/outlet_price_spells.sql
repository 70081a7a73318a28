WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
      AND outlet_id IS NOT NULL
), kept AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (PARTITION BY product_id, outlet_id, observed_at
                               ORDER BY received_at DESC, amount) = 1
), marked AS (
    SELECT *, amount IS DISTINCT FROM
              lag(amount) OVER (PARTITION BY product_id, outlet_id ORDER BY observed_at) AS changed
    FROM kept
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY product_id, outlet_id
                                      ORDER BY observed_at)::BIGINT AS spell_number
    FROM marked
)
SELECT product_id, outlet_id, spell_number, amount, min(observed_at) AS valid_from,
       max(observed_at) AS last_seen_at,
       lead(min(observed_at)) OVER (PARTITION BY product_id, outlet_id ORDER BY spell_number)
           AS valid_to,
       count(*) AS report_count
FROM numbered
GROUP BY product_id, outlet_id, spell_number, amount
