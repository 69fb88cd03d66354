WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
ordering AS (
    SELECT customer_id, count(*) AS lines, count(*) FILTER (status = 'refunded') AS refunds, sum(net) AS net,
        max(date_time) AS last_order
    FROM orders
    GROUP BY customer_id
),
visiting AS (
    SELECT customer_id, count(*) AS events, count(DISTINCT date_time::DATE) AS dates, max(date_time) AS last_event
    FROM activity
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, item_id AS top_item
    FROM orders
    WHERE status = 'shipped' AND item_id IS NOT NULL
    GROUP BY customer_id, item_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, item_id) = 1
)
SELECT customer_id, listed IS TRUE AS in_dimension,
    coalesce(lines, 0) AS order_count,
    coalesce(refunds, 0) AS refund_count,
    coalesce(net, 0)::DECIMAL(24, 2) AS net_revenue,
    coalesce(events, 0) AS event_count,
    coalesce(dates, 0) AS active_days,
    last_order, last_event, top_item
FROM ordering
FULL JOIN visiting USING (customer_id)
FULL JOIN (SELECT DISTINCT customer_id, true AS listed FROM d_customer) USING (customer_id)
LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL
