WITH activity AS (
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
)
SELECT customer_id, min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS event_count,
    count(*) FILTER (action_name = 'cart') AS cart_count
FROM numbered
GROUP BY customer_id, session_no
