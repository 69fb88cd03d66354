WITH delivered AS (
    SELECT 'user_order_log_inc' AS table_name, business_date, id, uniq_id, date_time, customer_id
    FROM user_order_log_inc
    UNION ALL
    SELECT 'user_activity_log_inc', business_date, id, uniq_id, date_time, customer_id FROM user_activity_log_inc
),
kept AS (
    SELECT *, (business_date - date_time::DATE)::INTEGER AS lag_days
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY table_name, business_date, uniq_id ORDER BY id) = 1
)
SELECT table_name, business_date, lag_days,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, business_date) AS batch_share
FROM kept
GROUP BY table_name, business_date, lag_days
