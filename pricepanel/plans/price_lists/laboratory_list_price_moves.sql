WITH steps AS (
    SELECT list_code, year, max(factory_price) AS price,
           lag(max(factory_price)) OVER (PARTITION BY list_code ORDER BY year, month) AS old_price
    FROM list_prices
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND factory_price > 0
    GROUP BY list_code, year, month
), makers AS (
    SELECT DISTINCT list_code, lower(trim(laboratory, ' ')) AS laboratory
    FROM crosswalk JOIN products USING (product_id)
    WHERE laboratory IS NOT NULL
)
SELECT laboratory, year, count(DISTINCT list_code) AS code_count, count(*) AS step_count,
       count(*) FILTER (price > old_price) AS rise_count,
       count(*) FILTER (price < old_price) AS cut_count,
       exp(avg(ln(price::DOUBLE / old_price::DOUBLE))) AS mean_step_ratio,
       max(price::DOUBLE / old_price::DOUBLE) AS max_step_ratio
FROM steps JOIN makers USING (list_code)
WHERE old_price IS NOT NULL
GROUP BY ALL
