WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
logs AS (
    SELECT 'user_order_log' AS table_name, customer_id, date_time::DATE AS row_date FROM orders
    UNION ALL
    SELECT 'user_activity_log', customer_id, date_time::DATE FROM activity
),
days AS (
    SELECT unnest(generate_series(DATE '2024-10-07', DATE '2025-01-26', INTERVAL 1 DAY))::DATE AS activity_date
),
counted AS (
    SELECT activity_date,
        count(DISTINCT customer_id) FILTER (row_date = activity_date) AS active_1d,
        count(DISTINCT customer_id) FILTER (row_date > activity_date - 7) AS active_7d,
        count(DISTINCT customer_id) AS active_28d
    FROM days LEFT JOIN logs ON row_date BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date
)
SELECT *, active_1d / nullif(active_28d, 0) AS stickiness FROM counted
