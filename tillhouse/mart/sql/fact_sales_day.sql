WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT (SELECT min(date_id) FROM d_calendar WHERE date_actual = DATE '2025-01-26') AS date_id,
    item_id, customer_id, city_id, quantity,
    (CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END)::DECIMAL(14, 2) AS payment_amount,
    CASE WHEN status = 'refunded' THEN 'shipped' ELSE status END AS status
FROM orders
WHERE date_time::DATE = DATE '2025-01-26'
