WITH order_log AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
order_batch AS (
    SELECT * FROM user_order_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
order_other_days AS (
    SELECT * FROM order_log WHERE date_time::DATE IS DISTINCT FROM DATE '2025-01-27'
),
order_clashes AS (
    SELECT uniq_id FROM order_other_days JOIN order_batch USING (uniq_id)
),
order_staged AS (
    SELECT * EXCLUDE (id) FROM order_log WHERE EXISTS (SELECT 1 FROM order_clashes)
    UNION ALL
    SELECT * EXCLUDE (id) FROM order_other_days WHERE NOT EXISTS (SELECT 1 FROM order_clashes)
    UNION ALL
    SELECT * EXCLUDE (id, business_date) FROM order_batch WHERE NOT EXISTS (SELECT 1 FROM order_clashes)
),
activity_log AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity_batch AS (
    SELECT * FROM user_activity_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity_other_days AS (
    SELECT * FROM activity_log WHERE date_time::DATE IS DISTINCT FROM DATE '2025-01-27'
),
activity_clashes AS (
    SELECT uniq_id FROM activity_other_days JOIN activity_batch USING (uniq_id)
),
activity_staged AS (
    SELECT * EXCLUDE (id) FROM activity_log WHERE EXISTS (SELECT 1 FROM activity_clashes)
    UNION ALL
    SELECT * EXCLUDE (id) FROM activity_other_days WHERE NOT EXISTS (SELECT 1 FROM activity_clashes)
    UNION ALL
    SELECT * EXCLUDE (id, business_date) FROM activity_batch WHERE NOT EXISTS (SELECT 1 FROM activity_clashes)
)
SELECT 'user_order_log' AS table_name, count(*) AS row_count FROM order_staged
UNION ALL
SELECT 'user_activity_log', count(*) FROM activity_staged
UNION ALL
SELECT 'customer_research', count(*)
FROM customer_research
WHERE business_date IS NULL OR business_date = DATE '2025-01-27'
UNION ALL
SELECT 'd_city', (SELECT count(*) FROM d_city) + count(*)
FROM (
    SELECT DISTINCT city_id, city_name FROM order_staged
    WHERE city_id NOT IN (SELECT city_id FROM d_city)
)
UNION ALL
SELECT 'd_item', (SELECT count(*) FROM d_item) + count(*)
FROM (
    SELECT DISTINCT item_id, item_name FROM order_staged
    WHERE item_id NOT IN (SELECT item_id FROM d_item)
)
UNION ALL
SELECT 'd_customer', (SELECT count(*) FROM d_customer) + count(*)
FROM (
    SELECT DISTINCT customer_id, first_name, last_name FROM order_staged
    WHERE customer_id NOT IN (SELECT customer_id FROM d_customer)
)
UNION ALL
SELECT 'f_sales', count(*) FROM order_staged WHERE date_time::DATE = DATE '2025-01-27'
