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
),
sold AS (
    SELECT item_id, coalesce(sum(net), 0) AS net_sales, coalesce(sum(net) FILTER (order_count > 0), 0) AS attributed
    FROM sales LEFT JOIN pairs USING (customer_id, item_id)
    WHERE item_id IS NOT NULL
    GROUP BY item_id
),
steps AS (
    SELECT item_id, net_sales, attributed,
        coalesce(sum(total_payment) FILTER (order_count > 0), 0) AS multiplied,
        coalesce(sum(DISTINCT total_payment) FILTER (order_count = 1), 0)
            + coalesce(sum(DISTINCT total_payment) FILTER (order_count > 1), 0) AS once_each,
        CASE WHEN max(order_date) < DATE '2025-01-27' THEN once_each ELSE 0 END AS reported
    FROM sold LEFT JOIN pairs USING (item_id)
    GROUP BY item_id, net_sales, attributed
)
SELECT item_id,
    net_sales::DECIMAL(24, 2) AS net_sales,
    (attributed - net_sales)::DECIMAL(24, 2) AS unattributed,
    (multiplied - attributed)::DECIMAL(24, 2) AS history_effect,
    (once_each - multiplied)::DECIMAL(24, 2) AS equal_totals_effect,
    (reported - once_each)::DECIMAL(24, 2) AS later_orders_effect,
    reported::DECIMAL(24, 2) AS retention_revenue
FROM steps
