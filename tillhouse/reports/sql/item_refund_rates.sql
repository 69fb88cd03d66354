WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
months AS (
    SELECT item_id, date_trunc('month', date_time)::DATE AS month_start,
        count(*) FILTER (status = 'shipped') AS shipped_lines,
        count(*) FILTER (status = 'refunded') AS refunded_lines,
        coalesce(sum(payment_amount) FILTER (status = 'shipped'), 0)::DECIMAL(24, 2) AS shipped_amount,
        coalesce(sum(payment_amount) FILTER (status = 'refunded'), 0)::DECIMAL(24, 2) AS refunded_amount,
        count(DISTINCT customer_id) FILTER (status = 'refunded') AS refunding_customers
    FROM orders
    WHERE item_id IS NOT NULL AND date_time IS NOT NULL AND status IN ('shipped', 'refunded')
    GROUP BY ALL
)
SELECT *, refunded_lines / nullif(shipped_lines, 0) AS refund_rate FROM months
