WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT 'user_order_log' AS table_name, date_time::DATE AS business_date,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count
FROM orders
WHERE (date_time BETWEEN TIMESTAMP '2024-12-24 12:00:00' AND TIMESTAMP '2024-12-31 00:00:00') IS NOT TRUE
GROUP BY business_date
