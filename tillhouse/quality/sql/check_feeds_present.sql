WITH shops AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS shop FROM landing_lines WHERE contains(file_path, '/')
),
shop_days AS (
    SELECT shop, unnest(generate_series(DATE '2025-01-27', DATE '2025-02-02', INTERVAL 1 DAY))::DATE AS business_date
    FROM shops
),
expected AS (
    SELECT *, unnest(['customer_research', 'user_order_log', 'user_activity_log']) AS table_name FROM shop_days
)
SELECT shop, business_date, table_name, 'file_sensor' AS dq_check_name,
    count(DISTINCT delivery_id) AS deliveries,
    (count(*) FILTER (line_text <> '') = 0)::INTEGER::DECIMAL(8, 2) AS dq_check_result
FROM expected LEFT JOIN landing_lines ON file_path = concat(shop, '/', business_date, table_name, '.csv')
GROUP BY shop, business_date, table_name
