WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
pairs AS (
    SELECT item_id, max(date_time)::DATE AS last_day
    FROM orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, item_id
    HAVING bool_or(date_time::DATE = DATE '2025-01-26')
),
held AS (
    SELECT 'd_item' AS table_name, item_id FROM d_item
    UNION
    SELECT 'd_item', item_id FROM orders
    UNION
    SELECT 'f_customer_retention', item_id FROM pairs GROUP BY item_id HAVING max(last_day) = DATE '2025-01-26'
)
SELECT * FROM held SEMI JOIN price_log USING (item_id)
