SELECT date_trunc('hour', date_time) AS hour_start, 'user_activity_log_isNull' AS dq_check_name,
    count(*) AS row_count,
    count(*) - count(customer_id) AS null_customers,
    count(*) - count(uniq_id) AS null_keys,
    (count(*) > count(customer_id))::INTEGER::DECIMAL(8, 2) AS dq_check_result
FROM user_activity_log
GROUP BY hour_start
