WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT 'user_order_log' AS table_name, (SELECT count(*) FROM user_order_log) AS rows_read,
    count(*) AS rows_written, sum(payment_amount)::DECIMAL(24, 2) AS amount_total
FROM orders
UNION ALL
SELECT 'user_activity_log', (SELECT count(*) FROM user_activity_log), count(*), NULL FROM activity
UNION ALL
SELECT 'customer_research', count(*), count(*), sum(amount)::DECIMAL(24, 2)
FROM customer_research
WHERE business_date IS NULL
UNION ALL
SELECT 'price_log', count(*), count(*), sum(price)::DECIMAL(24, 2) FROM price_log
