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
    SELECT *,
        list_transform(
            fields, lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN cell END
        ) AS cells,
        unnest(['date_time', 'city_id', 'customer_id', 'item_id', 'quantity', 'payment_amount']) AS column_name,
        unnest(['timestamp_ntz', 'bigint', 'bigint', 'bigint', 'bigint', 'decimal(14,2)']) AS kind,
        unnest(range(6)) AS column_no
    FROM lines JOIN headers USING (file_path)
    WHERE NOT is_header AND line_text <> ''
),
judged AS (
    SELECT *, cells[list_position(header, column_name)] AS cell,
        CASE kind
            WHEN 'bigint' THEN TRY_CAST(regexp_extract(cell, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) IS NULL
            WHEN 'timestamp_ntz' THEN TRY_CAST(
                regexp_extract(cell, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d$') AS TIMESTAMP
            ) IS NULL
            ELSE TRY_CAST(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(14, 2)) IS NULL
        END AS unfit,
        CASE
            WHEN fields IS NULL THEN 'broken quoting'
            WHEN len(fields) > coalesce(len(header), 0) THEN 'surplus fields'
            WHEN cell IS NOT NULL AND unfit THEN column_name || ' does not fit ' || kind
        END AS complaint
    FROM records
)
SELECT file_path, line_no, first(complaint ORDER BY column_no) AS reason, line_text
FROM judged
WHERE complaint IS NOT NULL
GROUP BY ALL
