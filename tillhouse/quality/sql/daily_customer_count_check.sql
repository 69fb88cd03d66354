WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
logs AS (
    SELECT 'user_order_log' AS table_name, customer_id, date_time::DATE AS row_date FROM orders
    UNION ALL
    SELECT 'user_activity_log', customer_id, date_time::DATE FROM activity
),
days AS (
    SELECT unnest(generate_series(DATE '2024-10-14', DATE '2025-01-27', INTERVAL 1 DAY))::DATE AS business_date
),
checked AS (
    SELECT unnest(['user_order_log', 'user_activity_log']) AS table_name, business_date FROM days
),
counted AS (
    SELECT checked.table_name, business_date,
        count(DISTINCT customer_id) FILTER (row_date = business_date) AS observed,
        count(DISTINCT customer_id) FILTER (row_date < business_date) AS expected
    FROM checked
    LEFT JOIN logs ON logs.table_name = checked.table_name AND row_date IN (business_date, business_date - 7)
    GROUP BY ALL
)
SELECT *, (10 * abs(observed - expected) > expected)::INTEGER::DECIMAL(8, 2) AS dq_check_result FROM counted
