WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), medians AS (
    SELECT replace(lower(active_ingredient), ' ', '') AS ingredient_key,
           replace(lower(strength), ' ', '') AS strength_key,
           replace(lower(dosage_form), ' ', '') AS form_key,
           year, product_id, median(amount::DECIMAL(24, 5)) AS price
    FROM used JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT ingredient_key, strength_key, form_key, year,
       row_number() OVER (alike ORDER BY price, product_id)::INT AS price_rank, product_id,
       price::DOUBLE AS median_amount, count(*) OVER alike AS group_size,
       price::DOUBLE / max(price::DOUBLE) OVER alike AS ratio_to_dearest
FROM medians
WHERE ingredient_key <> '' AND strength_key <> '' AND form_key <> ''
WINDOW alike AS (PARTITION BY ingredient_key, strength_key, form_key, year)
QUALIFY price_rank <= 3 AND group_size >= 2
