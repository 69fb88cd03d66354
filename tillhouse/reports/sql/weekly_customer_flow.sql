WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
active AS (
    SELECT DISTINCT customer_id, date_trunc('week', date_time)::DATE AS week_start,
        date_trunc('week', min(date_time) OVER (PARTITION BY customer_id))::DATE AS first_week
    FROM purchases
),
week_before AS (
    SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT week_start,
    count(*) FILTER (first_week = week_start) AS new_customers,
    count(*) FILTER (first_week < week_start AND was_active) AS retained_customers,
    count(*) FILTER (first_week < week_start AND was_active IS NULL) AS won_back_customers,
    count(*) FILTER (first_week IS NULL) AS lapsed_customers
FROM active FULL JOIN week_before USING (customer_id, week_start)
GROUP BY week_start
