WITH log AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
batch AS (
    SELECT * FROM user_order_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
other_days AS (
    SELECT * FROM log WHERE date_time::DATE IS DISTINCT FROM DATE '2025-01-27'
),
clashes AS (
    SELECT uniq_id FROM other_days JOIN batch USING (uniq_id)
),
staged AS (
    SELECT * EXCLUDE (id) FROM log WHERE EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id) FROM other_days WHERE NOT EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id, business_date) FROM batch WHERE NOT EXISTS (SELECT 1 FROM clashes)
),
sales AS (
    SELECT customer_id, item_id, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM staged
    WHERE date_time::DATE = DATE '2025-01-27'
),
pairs AS (
    SELECT customer_id, item_id,
        count(history.uniq_id) AS order_count,
        count(DISTINCT history.uniq_id) FILTER (history.status = 'refunded') AS refunded_amount,
        sum(sales.net)::DECIMAL(38, 2) AS total_payment,
        max(history.date_time) AS order_date
    FROM sales JOIN staged AS history USING (customer_id, item_id)
    GROUP BY ALL
)
SELECT
    count(*) FILTER (order_count = 1) AS new_customers_count,
    count(*) FILTER (order_count > 1) AS returning_customers_count,
    count(*) FILTER (refunded_amount > 0) AS refunded_customer_count,
    'weekly' AS period_name,
    week(DATE '2025-01-27')::INTEGER AS period_id,
    item_id,
    (sum(DISTINCT total_payment) FILTER (order_count = 1))::DECIMAL(14, 2) AS new_customers_revenue,
    (sum(DISTINCT total_payment) FILTER (order_count > 1))::DECIMAL(14, 2) AS returning_customers_revenue,
    (sum(DISTINCT total_payment) FILTER (refunded_amount > 0))::DECIMAL(14, 2) AS customers_refunded
FROM pairs
GROUP BY item_id
HAVING max(order_date) < DATE '2025-01-28'
