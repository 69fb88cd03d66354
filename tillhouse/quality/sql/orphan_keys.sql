WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
unmatched AS (
    SELECT 'd_city' AS dimension, city_id AS key_id, date_time FROM orders ANTI JOIN d_city USING (city_id)
    UNION ALL
    SELECT 'd_item', item_id, date_time FROM orders ANTI JOIN d_item USING (item_id)
    UNION ALL
    SELECT 'd_customer', customer_id, date_time FROM orders ANTI JOIN d_customer USING (customer_id)
)
SELECT dimension, key_id, count(*) AS order_count, min(date_time) AS first_seen
FROM unmatched
WHERE key_id IS NOT NULL
GROUP BY ALL
