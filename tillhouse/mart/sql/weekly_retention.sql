WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
customers AS (
    SELECT isoyear(date_time)::INTEGER AS period_year, week(date_time)::INTEGER AS period_id, item_id, customer_id,
        count(*) AS lines, bool_or(status = 'refunded') AS refunded, sum(net) AS net
    FROM orders
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
)
SELECT period_year,
    count(*) FILTER (lines = 1) AS new_customers_count,
    count(*) FILTER (lines > 1) AS returning_customers_count,
    count(*) FILTER (refunded) AS refunded_customer_count,
    'weekly' AS period_name, period_id, item_id,
    (sum(net) FILTER (lines = 1))::DECIMAL(14, 2) AS new_customers_revenue,
    (sum(net) FILTER (lines > 1))::DECIMAL(14, 2) AS returning_customers_revenue,
    (sum(net) FILTER (refunded))::DECIMAL(14, 2) AS customers_refunded
FROM customers
GROUP BY period_year, period_id, item_id
