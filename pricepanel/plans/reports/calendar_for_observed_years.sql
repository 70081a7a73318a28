WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(observed_at)), 1, 1),
                                  make_date(year(max(observed_at)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM price_obs
)
SELECT date,
       ['lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado', 'domingo'][isodow(date)]
           AS day_name,
       ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
        'octubre', 'noviembre', 'diciembre'][month(date)] AS month_name,
       isodow(date)::INT AS day_of_week, isoyear(date)::INT AS iso_year,
       week(date)::INT AS iso_week, date_trunc('month', date)::DATE AS month_start,
       last_day(date) AS month_end, count(observed_at) AS observation_count,
       count(DISTINCT outlet_id) AS outlet_count
FROM days LEFT JOIN price_obs ON observed_at::DATE = date
GROUP BY date
