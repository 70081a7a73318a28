WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS date
    FROM price_obs
)
SELECT date, day(date)::INT AS day_of_month, dayname(date) AS day_name,
       strftime(date, '%W')::INT + (isodow(date_trunc('year', date)) <> 1)::INT AS week,
       week(date)::INT AS iso_week, isodow(date)::INT AS day_of_week, month(date)::INT AS month,
       monthname(date) AS month_name, quarter(date)::INT AS quarter, year(date)::INT AS year,
       date_trunc('month', date)::DATE AS month_start, make_date(year(date), 12, 31) AS period_end,
       dayofyear(date)::INT AS day_of_year, count(received_at) AS received_count,
       max(date - observed_at::DATE)::INT AS longest_delay_days
FROM days LEFT JOIN price_obs ON received_at::DATE = date
GROUP BY date
