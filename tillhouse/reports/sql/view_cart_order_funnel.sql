WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
activity AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
journeys AS (
    SELECT customer_id, item_id, date_time::DATE AS journey_day, min(date_time) AS first_view
    FROM activity
    WHERE action_name = 'view' AND customer_id IS NOT NULL AND item_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
),
with_cart AS (
    SELECT *, (
        SELECT min(date_time) FROM activity
        WHERE action_name = 'cart' AND customer_id = journey.customer_id AND item_id = journey.item_id
            AND date_time::DATE = journey_day AND date_time >= first_view
    ) AS first_cart
    FROM journeys AS journey
),
with_order AS (
    SELECT *, (
        SELECT min(date_time) FROM purchases
        WHERE customer_id = journey.customer_id AND item_id = journey.item_id
            AND date_time::DATE = journey_day AND date_time >= first_cart
    ) AS first_order
    FROM with_cart AS journey
)
SELECT item_id, count(*) AS viewed, count(first_cart) AS carted, count(first_order) AS ordered,
    count(first_order) / count(*) AS conversion_rate
FROM with_order
GROUP BY item_id
