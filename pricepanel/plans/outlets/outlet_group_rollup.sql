WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), joined AS (
    SELECT product_id, year, family, subfamily, amount
    FROM used
    JOIN (SELECT DISTINCT outlet_id, family, subfamily FROM outlet_groups) USING (outlet_id)
), counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT *, 'subfamily' AS group_level FROM joined
          UNION ALL BY NAME SELECT * EXCLUDE (subfamily), 'family' AS group_level FROM joined
          UNION ALL BY NAME SELECT product_id, year, amount, 'all' AS group_level FROM joined)
    GROUP BY ALL
)
SELECT product_id, year, group_level, family, subfamily, sum(n)::BIGINT AS observation_count,
       count(*) AS price_count, first(amount ORDER BY n DESC, amount) AS modal_amount,
       max(n) AS modal_count
FROM counts
GROUP BY ALL
