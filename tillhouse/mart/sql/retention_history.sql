WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
pairs AS (
    SELECT sale.date_time::DATE AS business_date, sale.customer_id, sale.item_id,
        count(history.uniq_id) AS order_count,
        count(DISTINCT history.uniq_id) FILTER (history.status = 'refunded') AS refunded_amount,
        sum(sale.net) AS total_payment
    FROM orders AS sale JOIN orders AS history USING (customer_id, item_id)
    WHERE history.date_time::DATE <= sale.date_time::DATE
    GROUP BY ALL
)
SELECT business_date,
    count(*) FILTER (order_count = 1) AS new_customers_count,
    count(*) FILTER (order_count > 1) AS returning_customers_count,
    count(*) FILTER (refunded_amount > 0) AS refunded_customer_count,
    'weekly' AS period_name,
    week(business_date)::INTEGER AS period_id,
    item_id,
    (sum(DISTINCT total_payment) FILTER (order_count = 1))::DECIMAL(14, 2) AS new_customers_revenue,
    (sum(DISTINCT total_payment) FILTER (order_count > 1))::DECIMAL(14, 2) AS returning_customers_revenue,
    (sum(DISTINCT total_payment) FILTER (refunded_amount > 0))::DECIMAL(14, 2) AS customers_refunded
FROM pairs
GROUP BY business_date, item_id
