WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
weeks AS (
    SELECT *, date_trunc('week', date_time)::DATE AS week_start,
        date_trunc('week', min(date_time) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM purchases
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY cohort_week
),
cells AS (
    SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_offset,
        count(DISTINCT customer_id) AS active_customers,
        coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM weeks
    GROUP BY ALL
)
SELECT cohort_week, week_offset, cohort_size, active_customers, active_customers / cohort_size AS retention_rate,
    revenue,
    (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset))::DECIMAL(24, 2) AS cumulative_revenue
FROM cells JOIN cohorts USING (cohort_week)
