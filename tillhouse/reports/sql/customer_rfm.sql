WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
buyers AS (
    SELECT customer_id,
        (DATE '2025-01-27' - max(date_time)::DATE)::INTEGER AS recency_days,
        count(DISTINCT date_time::DATE) AS frequency,
        coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS spend
    FROM purchases
    WHERE date_time < DATE '2025-01-27'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
