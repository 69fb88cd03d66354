WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT customer_id, first_name, last_name, city_id, false AS is_new FROM d_customer
UNION ALL
SELECT customer_id, first_name, last_name, max(city_id), true
FROM orders
WHERE customer_id NOT IN (SELECT customer_id FROM d_customer)
GROUP BY ALL
