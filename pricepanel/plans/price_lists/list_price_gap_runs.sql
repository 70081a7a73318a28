WITH priced AS (
    SELECT list_code, make_date(year, month, 1) AS day, max(factory_price) AS price
    FROM list_prices
    WHERE list_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
      AND factory_price <> 0
    GROUP BY ALL
), panel AS (
    SELECT list_code, unnest(generate_series(min(day), (SELECT max(day) FROM priced),
                                             INTERVAL 1 MONTH))::DATE AS day
    FROM priced GROUP BY list_code
), marked AS (
    SELECT *, count(price) OVER (code ORDER BY day) AS run,
           last_value(price IGNORE NULLS) OVER (code ORDER BY day) AS price_before,
           last_value(price IGNORE NULLS) OVER (code ORDER BY day DESC) AS price_after
    FROM panel LEFT JOIN priced USING (list_code, day)
    WINDOW code AS (PARTITION BY list_code)
)
SELECT list_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_months,
       price_before, price_after
FROM marked
WHERE price IS NULL
GROUP BY list_code, run, price_before, price_after
