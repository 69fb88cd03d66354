WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
sold AS (
    SELECT item_id, date_time::DATE AS sale_date, net
    FROM orders
    WHERE item_id IS NOT NULL AND date_time::DATE BETWEEN DATE '2024-10-07' AND DATE '2025-01-26'
),
item_days AS (
    SELECT item_id, unnest(generate_series(DATE '2024-10-07', DATE '2025-01-26', INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT DISTINCT item_id FROM sold)
),
daily AS (
    SELECT item_id, sale_date, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_revenue
    FROM item_days LEFT JOIN sold USING (item_id, sale_date)
    GROUP BY item_id, sale_date
)
SELECT *,
    (sum(net_revenue) OVER (in_order ROWS 6 PRECEDING))::DECIMAL(24, 2) AS revenue_7d,
    (sum(net_revenue) OVER in_order)::DECIMAL(24, 2) AS running_revenue,
    (net_revenue - lag(net_revenue, 7) OVER in_order)::DECIMAL(24, 2) AS week_change
FROM daily
WINDOW in_order AS (PARTITION BY item_id ORDER BY sale_date)
