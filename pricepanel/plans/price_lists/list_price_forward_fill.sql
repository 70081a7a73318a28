WITH entries AS (
    SELECT list_code, year::BIGINT * 12 + month - 1 AS t, factory_price, retail_price
    FROM list_prices
    WHERE list_code IS NOT NULL AND month BETWEEN 1 AND 12 AND factory_price <> 0
), span AS (
    SELECT unnest(generate_series(min(t), max(t))) AS target FROM entries
)
SELECT list_code, (target // 12)::INT AS year, (target % 12 + 1)::INT AS month, factory_price,
       retail_price, (target - t)::INT AS age_months
FROM entries JOIN span ON t <= target
QUALIFY row_number() OVER (PARTITION BY list_code, target
                           ORDER BY t DESC, factory_price DESC, retail_price DESC NULLS LAST) = 1
