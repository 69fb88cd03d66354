WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT uniq_id, customer_id, item_id, date_time
FROM activity AS cart
WHERE action_name = 'cart' AND customer_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM orders
        WHERE status = 'shipped' AND customer_id = cart.customer_id AND item_id = cart.item_id
            AND date_time BETWEEN cart.date_time AND cart.date_time + INTERVAL 60 MINUTE
    )
