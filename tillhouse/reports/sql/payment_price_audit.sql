WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
entries AS (
    SELECT item_id, date_time, min(price) AS list_price
    FROM price_log
    WHERE item_id IS NOT NULL AND date_time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
priced AS (
    SELECT uniq_id, orders.item_id, orders.date_time, list_price,
        (payment_amount - quantity * list_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS difference
    FROM orders ASOF LEFT JOIN entries ON orders.item_id = entries.item_id AND orders.date_time >= entries.date_time
    WHERE status = 'shipped' AND orders.item_id IS NOT NULL AND orders.date_time IS NOT NULL
        AND quantity IS NOT NULL AND payment_amount IS NOT NULL
)
SELECT *, CASE WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid' ELSE 'no_price' END AS finding
FROM priced
WHERE difference IS DISTINCT FROM 0
