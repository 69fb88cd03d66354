WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-27', DATE '2025-02-03', INTERVAL 1 DAY))::DATE AS business_date
),
outcomes AS (
    SELECT business_date,
        unnest(['has_customers', 'has_refunds', 'all_dated', 'status_named']) AS dq_check_name,
        unnest([
            count(customer_id) > 0,
            sum(payment_amount) FILTER (status = 'refunded') <> 0,
            count(date_time) = count(*),
            min(status) <> ''
        ]) AS passes
    FROM days LEFT JOIN user_order_log_inc USING (business_date)
    GROUP BY business_date
)
SELECT business_date, dq_check_name, (passes IS NOT TRUE)::INTEGER::DECIMAL(8, 2) AS dq_check_result FROM outcomes
