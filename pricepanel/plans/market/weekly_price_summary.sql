WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), days AS (
    SELECT year, unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31),
                                        INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT year FROM used)
), numbered AS (
    SELECT *, count_if(isodow(day) = 1 OR dayofyear(day) = 1)
                  OVER (PARTITION BY year ORDER BY day)::INT AS week
    FROM days
), weeks AS (
    SELECT day, week, min(day) OVER (PARTITION BY year, week) AS week_start,
           max(day) OVER (PARTITION BY year, week) AS week_end
    FROM numbered
)
SELECT product_id, year, week, week_start, week_end, count(*) AS observation_count,
       count(DISTINCT day) AS day_count, min(amount) AS min_amount,
       median(amount::DOUBLE) AS median_amount, max(amount) AS max_amount
FROM used JOIN weeks ON day = observed_at::DATE
GROUP BY ALL
