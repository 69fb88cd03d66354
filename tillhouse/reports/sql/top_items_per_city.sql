WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
revenue AS (
    SELECT date_trunc('week', date_time)::DATE AS week_start, city_id, item_id,
        sum(net)::DECIMAL(24, 2) AS net_revenue
    FROM orders
    WHERE city_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL AND net IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, city_id,
    (row_number() OVER (PARTITION BY week_start, city_id ORDER BY net_revenue DESC, item_id))::INTEGER AS place,
    (SELECT min(city_name) FROM d_city WHERE d_city.city_id = revenue.city_id) AS city_name,
    item_id,
    (SELECT item_name FROM d_item WHERE d_item.item_id = revenue.item_id) AS item_name,
    net_revenue
FROM revenue
QUALIFY place <= 5
