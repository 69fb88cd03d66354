WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
entries AS (
    SELECT item_id, date_time, min(price) AS list_price
    FROM price_log
    WHERE item_id IS NOT NULL AND date_time IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM entries
    QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY item_id ORDER BY date_time)
),
periods AS (
    SELECT item_id, date_time AS valid_from,
        lead(date_time) OVER (PARTITION BY item_id ORDER BY date_time) AS valid_to, list_price AS price
    FROM changes
)
SELECT periods.*,
    count(orders.id) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
FROM periods
LEFT JOIN orders
    ON status = 'shipped'
    AND orders.item_id = periods.item_id
    AND date_time >= valid_from
    AND date_time < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY ALL
