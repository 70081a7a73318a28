WITH used AS (
    SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month,
           year(observed_at) * 12 + month(observed_at) - 1 AS t
    FROM price_obs
    WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND amount > 0
), centred AS (
    SELECT *, median(amount::DECIMAL(28, 6)) OVER cell AS centre, count(*) OVER cell AS n
    FROM used
    WINDOW cell AS (PARTITION BY product_id, t)
), spread AS (
    SELECT *, median(abs(amount - centre)) OVER (PARTITION BY product_id, t) AS deviation
    FROM centred
)
SELECT product_id, outlet_id, amount, observed_at, centre::DOUBLE AS month_median,
       deviation::DOUBLE AS median_deviation, if(amount > centre, 'high', 'low') AS direction
FROM spread
WHERE n >= 5 AND abs(amount - centre) > 5 * deviation
  AND (amount > 3 * centre OR 3 * amount::DECIMAL(28, 4) < centre)
