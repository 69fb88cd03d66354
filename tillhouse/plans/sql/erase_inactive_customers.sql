WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
), activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
), active AS (
    SELECT customer_id FROM orders WHERE date_time >= TIMESTAMP '2024-12-01'
    UNION SELECT customer_id FROM activity WHERE date_time >= TIMESTAMP '2024-12-01'
), held AS (
    SELECT 'user_order_log' AS table_name, customer_id, 'anonymised' AS action FROM orders
    UNION ALL SELECT 'f_sales', customer_id, 'anonymised' FROM orders WHERE date_time IS NOT NULL
    UNION ALL SELECT 'user_activity_log', customer_id, 'deleted' FROM activity
    UNION ALL SELECT 'd_customer', customer_id, 'deleted' FROM d_customer
)
SELECT table_name, customer_id, action, count(*) AS row_count
FROM held ANTI JOIN active USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
