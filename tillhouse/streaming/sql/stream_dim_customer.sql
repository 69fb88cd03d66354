SELECT customer_id, first_name, last_name, city_id, id AS source_id
FROM user_order_log ANTI JOIN d_customer USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY id) = 1
