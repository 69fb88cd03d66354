WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT city_id, city_name, false AS is_new FROM d_city
UNION ALL
SELECT city_id, city_name, true
FROM orders
WHERE city_id NOT IN (SELECT city_id FROM d_city)
GROUP BY ALL
