WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
entries AS (
    SELECT item_id, date_time, min(price) AS list_price
    FROM price_log
    WHERE item_id IS NOT NULL AND date_time IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT orders.item_id,
    count(*) AS line_count,
    regr_slope(ln(quantity), ln(list_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(list_price)) AS intercept
FROM orders ASOF JOIN entries ON orders.item_id = entries.item_id AND orders.date_time >= entries.date_time
WHERE status = 'shipped' AND quantity > 0 AND orders.date_time IS NOT NULL
GROUP BY orders.item_id
HAVING count(*) >= 30 AND count(DISTINCT list_price) > 1 AND count(DISTINCT quantity) > 1
