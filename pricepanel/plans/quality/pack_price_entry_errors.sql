WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), judged AS (
    SELECT *, median(amount::DECIMAL(24, 5)) OVER cell AS centre, count(*) OVER cell AS n
    FROM used JOIN products USING (product_id)
    WHERE units_per_pack >= 5
    WINDOW cell AS (PARTITION BY product_id, year, quarter(observed_at))
)
SELECT product_id, outlet_id, amount, observed_at, units_per_pack,
       centre::DOUBLE AS quarter_median, amount::DOUBLE / units_per_pack AS repaired_amount
FROM judged
WHERE n >= 5 AND amount BETWEEN 0.5 * centre * units_per_pack AND 2 * centre * units_per_pack
