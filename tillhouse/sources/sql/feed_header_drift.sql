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
),
deliveries AS (
    SELECT delivery_id, file_path,
        coalesce(any_value(fields) FILTER (is_header), []) AS header,
        count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines,
        [
            'id', 'uniq_id', 'date_time', 'city_id', 'city_name', 'customer_id', 'first_name', 'last_name',
            'item_id', 'item_name', 'quantity', 'payment_amount', 'status'
        ] AS expected
    FROM lines
    GROUP BY delivery_id, file_path
),
placed AS (
    SELECT *,
        list_filter(list_transform(expected, lambda wanted: list_position(header, wanted)), lambda spot: spot > 0)
            AS spots
    FROM deliveries
)
SELECT delivery_id, file_path,
    coalesce(array_to_string(list_filter(expected, lambda wanted: NOT list_contains(header, wanted)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(header, lambda given: NOT list_contains(expected, given)), ','), '')
        AS extra_columns,
    spots <> list_sort(spots) AS reordered,
    data_lines
FROM placed
