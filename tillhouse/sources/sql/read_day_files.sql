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
    WHERE ends_with(file_path, '/2025-01-31user_activity_log.csv')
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
    SELECT file_path, line_no,
        cells[list_position(header, 'uniq_id')] AS uniq_id,
        cells[list_position(header, 'date_time')] AS date_time,
        cells[list_position(header, 'customer_id')] AS customer_id,
        cells[list_position(header, 'action_name')] AS action_name,
        cells[list_position(header, 'item_id')] AS item_id,
        cells[list_position(header, 'search_text')] AS search_text,
        cells[list_position(header, 'promo_code')] AS promo_code
    FROM records
),
typed AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(date_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d$') AS TIMESTAMP)
            AS date_time,
        TRY_CAST(regexp_extract(customer_id, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id
    ),
    list_count([date_time, customer_id]) AS given
    FROM texts
)
SELECT * EXCLUDE (given) FROM typed WHERE given = list_count([year(date_time), customer_id])
