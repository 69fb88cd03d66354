WITH lines AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_path, delivery_id) AS is_header,
        CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            )
        END AS fields
    FROM landing_lines
    WHERE ends_with(file_path, 'user_order_log.csv')
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY file_path)
),
headers AS (
    SELECT file_path, fields AS header FROM lines WHERE is_header
),
records AS (
    SELECT file_path, line_no, header,
        list_transform(
            fields, lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN cell END
        ) AS cells
    FROM lines JOIN headers USING (file_path)
    WHERE NOT is_header AND len(fields) <= len(header)
),
texts AS (
    SELECT file_path, line_no, list_contains(header, 'uniq_id') AS keyed,
        cells[list_position(header, 'uniq_id')] AS uniq_id,
        cells[list_position(header, 'date_time')] AS date_time,
        cells[list_position(header, 'city_id')] AS city_id,
        cells[list_position(header, 'customer_id')] AS customer_id,
        cells[list_position(header, 'item_id')] AS item_id,
        cells[list_position(header, 'quantity')] AS quantity,
        cells[list_position(header, 'payment_amount')] AS payment_amount
    FROM records
),
typed AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(date_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d$') AS TIMESTAMP)
            AS date_time,
        TRY_CAST(regexp_extract(city_id, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS city_id,
        TRY_CAST(regexp_extract(customer_id, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(item_id, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS item_id,
        TRY_CAST(regexp_extract(quantity, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS quantity,
        TRY_CAST(regexp_extract(payment_amount, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(14, 2)) AS payment_amount
    ),
    list_count([date_time, city_id, customer_id, item_id, quantity, payment_amount]) AS given
    FROM texts
),
judged AS (
    SELECT date_time,
        CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS shop,
        TRY_CAST(regexp_extract(file_path, '(?:^|/)(\d{4}-\d\d-\d\d)[^/]*$', 1) AS DATE) AS business_date,
        given = list_count([year(date_time), city_id, customer_id, item_id, quantity, payment_amount]) AS fits,
        NOT keyed OR row_number() OVER (PARTITION BY file_path, uniq_id, fits ORDER BY line_no) = 1 AS is_first
    FROM lines LEFT JOIN typed USING (file_path, line_no)
    WHERE NOT is_header AND line_text <> ''
)
SELECT shop, business_date,
    count(*) AS records,
    count(*) FILTER (fits IS NOT TRUE) AS rejected,
    count(*) FILTER (fits AND NOT is_first) AS repeated,
    count(*) FILTER (fits AND is_first) AS kept,
    count(*) FILTER (fits AND is_first AND date_time::DATE <> business_date) AS misdated
FROM judged
GROUP BY shop, business_date
