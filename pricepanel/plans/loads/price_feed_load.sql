WITH lines AS (
    SELECT *, if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line) AS body FROM price_feed
), split AS (
    SELECT *, [trim(part, ' ') FOR part IN string_split(body, '|')] AS f FROM lines
), timed AS (
    SELECT *, if(
        regexp_full_match(f[4], '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d)?'),
        try_strptime(f[4], ['%Y-%m-%d', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']),
        NULL) AS moment
    FROM split
), judged AS (
    SELECT *, CASE WHEN trim(coalesce(body, ''), ' ') = '' THEN 'blank'
                   WHEN len(f) <> 4 THEN 'bad_fields'
                   WHEN f[1] = 'product_id' THEN 'header'
                   WHEN '' IN (f[1], f[2]) THEN 'bad_key'
                   WHEN NOT regexp_full_match(f[3], '|-?\d{1,14}([.,]\d{1,4})?') THEN 'bad_amount'
                   WHEN f[4] <> '' AND coalesce(year(moment), 0) < 1 THEN 'bad_time'
                   ELSE 'ok' END AS status
    FROM timed
)
SELECT line_id, file_name, status,
       if(status = 'ok', f[1], NULL) AS product_id, if(status = 'ok', f[2], NULL) AS outlet_id,
       if(status = 'ok', try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 4)), NULL) AS amount,
       if(status = 'ok', moment, NULL) AS observed_at
FROM judged
