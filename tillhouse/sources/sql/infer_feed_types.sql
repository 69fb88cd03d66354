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
    WHERE ends_with(file_path, 'customer_research.csv') OR ends_with(file_path, 'price_log.csv')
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
named AS (
    SELECT file_path, unnest(list_distinct(header)) AS column_name FROM headers
),
texts AS (
    SELECT regexp_extract(file_path, '(customer_research|price_log)\.csv$', 1) AS feed, column_name, line_no,
        cells[list_position(header, column_name)] AS cell
    FROM named LEFT JOIN records USING (file_path)
)
SELECT feed, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(TRY_CAST(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(line_no) - count(cell) AS null_count
FROM texts
GROUP BY feed, column_name
