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
)
SELECT table_name, row_date AS business_date, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM logs
WHERE row_date IS NULL OR row_date NOT BETWEEN DATE '2024-12-24' AND DATE '2024-12-31'
GROUP BY ALL
