WITH days AS (
    SELECT DISTINCT outlet_id, observed_at::DATE AS day, date_trunc('month', observed_at) AS month
    FROM price_obs WHERE observed_at IS NOT NULL
), activity AS (
    SELECT outlet_id, count(*) AS n, min(day) AS first_day, max(day) AS last_day,
           max(gap)::INT AS longest_gap_days, min(month) AS first_month,
           count(DISTINCT month) AS own_months
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY outlet_id ORDER BY day) AS gap FROM days)
    GROUP BY outlet_id
)
SELECT outlet_id, segment, coalesce(n, 0) AS day_count, first_day, last_day, longest_gap_days,
       (SELECT count(DISTINCT month) FROM days WHERE month >= first_month) - own_months
           AS missed_months,
       ((SELECT max(day) FROM days) - last_day)::INT AS silent_days
FROM outlets LEFT JOIN activity USING (outlet_id)
