WITH kept AS (
    SELECT product_id, family, subfamily, amount,
           year(observed_at)::INT AS year, month(observed_at)::INT AS month
    FROM price_obs JOIN products USING (product_id) JOIN outlet_groups USING (outlet_id)
    WHERE lower(rtrim(department, ' ')) = 'lima' AND lower(rtrim(subfamily, ' ')) <> 'sanna'
), counts AS (
    SELECT product_id, family, year, month, amount, count(*) AS n
    FROM kept WHERE family IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT product_id, family, year, month, bool_or(amount IS NULL) AS blanked,
           first(amount ORDER BY n, amount) AS rarest,
           first(amount ORDER BY n DESC, amount) AS modal
    FROM counts GROUP BY ALL
)
SELECT family, year, month, count(*) AS cell_count, count(*) FILTER (blanked) AS blanked_count,
       count(*) FILTER (NOT blanked AND rarest < modal) AS lower_count,
       count(*) FILTER (NOT blanked AND rarest = modal) AS equal_count,
       count(*) FILTER (NOT blanked AND rarest > modal) AS higher_count,
       median(rarest::DOUBLE / nullif(modal::DOUBLE, 0))
           FILTER (NOT blanked AND rarest > 0 AND modal > 0) AS median_ratio
FROM cells
GROUP BY ALL
