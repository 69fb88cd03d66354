WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT item_id, item_name, false AS is_new FROM d_item
UNION ALL
SELECT item_id, item_name, true
FROM orders
WHERE item_id NOT IN (SELECT item_id FROM d_item)
GROUP BY ALL
