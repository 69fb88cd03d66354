WITH RECURSIVE orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date_time) AS basket, item_id
    FROM purchases
    WHERE item_id IS NOT NULL
),
subsets AS (
    SELECT basket, [item_id] AS item_ids FROM members
    UNION ALL
    SELECT basket, list_append(item_ids, item_id)
    FROM subsets JOIN members USING (basket)
    WHERE item_id > item_ids[-1] AND len(item_ids) < 4
)
SELECT item_ids, len(item_ids)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / (SELECT max(basket) FROM members) AS support
FROM subsets
WHERE len(item_ids) > 1
GROUP BY item_ids
HAVING count(*) >= 3 AND count(*) * 5000 >= (SELECT max(basket) FROM members)
