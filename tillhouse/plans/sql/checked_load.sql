WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
measured (table_name, dq_check_name, observed, lowest, highest) AS (
    SELECT 'customer_research', 'file_sensor', least(count(*), 1), 1, 1
    FROM customer_research
    WHERE business_date IS NULL
    UNION ALL
    SELECT 'user_order_log', 'file_sensor', least(count(*), 1), 1, 1 FROM orders
    UNION ALL
    SELECT 'user_activity_log', 'file_sensor', least(count(*), 1), 1, 1 FROM activity
    UNION ALL
    SELECT 'user_order_log', 'user_order_log_isNull', count(*) - count(customer_id), 0, 0 FROM orders
    UNION ALL
    SELECT 'user_activity_log', 'user_activity_log_isNull', count(*) - count(customer_id), 0, 0 FROM activity
    UNION ALL
    SELECT 'user_order_log', 'check_row_count_user_order_log', count(DISTINCT customer_id), 2.7, 3.3 FROM orders
    UNION ALL
    SELECT 'user_activity_log', 'check_row_count_user_activity_log', count(DISTINCT customer_id), 2.7, 3.3
    FROM activity
)
SELECT table_name, dq_check_name, TIMESTAMP '2025-01-27' AS datetime, observed,
    (observed NOT BETWEEN lowest AND highest)::INTEGER::DECIMAL(8, 2) AS dq_check_result
FROM measured
