WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
sales AS (
    SELECT customer_id, item_id, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM orders
    WHERE date_time::DATE = DATE '2025-01-26'
),
pairs AS (
    SELECT customer_id, item_id,
        count(history.uniq_id) AS order_count,
        count(DISTINCT history.uniq_id) FILTER (history.status = 'refunded') AS refunded_amount,
        sum(sales.net)::DECIMAL(38, 2) AS total_payment,
        max(history.date_time) AS order_date
    FROM sales JOIN orders AS history USING (customer_id, item_id)
    GROUP BY ALL
)
SELECT * FROM pairs
