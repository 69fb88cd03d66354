WITH orders AS (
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
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holders FROM members
)
SELECT a.item_id AS item_a, b.item_id AS item_b,
    count(*) AS basket_count,
    count(*) / a.holders AS confidence_a,
    count(*) / b.holders AS confidence_b,
    count(*) * (SELECT max(basket) FROM members) / (a.holders * b.holders) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.holders, b.holders
HAVING count(*) >= 2
