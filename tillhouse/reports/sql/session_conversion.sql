WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
gaps AS (
    SELECT *,
        date_time > lag(date_time) OVER (PARTITION BY customer_id ORDER BY date_time) + INTERVAL 30 MINUTE AS opens
    FROM activity
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY date_time) AS session_no FROM gaps
),
sessions AS (
    SELECT customer_id, min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS event_count
    FROM numbered
    GROUP BY customer_id, session_no
)
SELECT sessions.*, count(orders.id) AS order_count, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
FROM sessions
LEFT JOIN orders
    ON status = 'shipped'
    AND orders.customer_id = sessions.customer_id
    AND date_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
GROUP BY ALL
