WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
customers AS (
    SELECT item_id, count(*) AS lines, bool_or(status = 'refunded') AS refunded, sum(net) AS net
    FROM orders
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY item_id, customer_id
)
SELECT item_id,
    count(*) FILTER (lines = 1) AS new_customers_count,
    count(*) FILTER (lines > 1) AS returning_customers_count,
    count(*) FILTER (refunded) AS refunded_customer_count,
    (sum(net) FILTER (lines = 1))::DECIMAL(24, 2) AS new_customers_revenue,
    (sum(net) FILTER (lines > 1))::DECIMAL(24, 2) AS returning_customers_revenue,
    (sum(net) FILTER (refunded))::DECIMAL(24, 2) AS customers_refunded
FROM customers
GROUP BY item_id
