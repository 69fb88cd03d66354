WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
latest AS (
    SELECT customer_id, first_name, last_name, city_id
    FROM orders
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_time DESC, id DESC) = 1
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM d_customer) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM latest
UNION ALL
SELECT *, 'kept' FROM d_customer ANTI JOIN latest USING (customer_id)
