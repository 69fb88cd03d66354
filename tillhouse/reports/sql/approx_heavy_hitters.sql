WITH counted AS (
    SELECT 'customer' AS key_kind, customer_id, NULL::BIGINT AS item_id, count(*) AS row_estimate
    FROM user_order_log
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    UNION ALL
    SELECT 'item', NULL, item_id, count(*) FROM user_order_log WHERE item_id IS NOT NULL GROUP BY item_id
    UNION ALL
    SELECT 'pair', customer_id, item_id, count(*)
    FROM user_order_log
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY customer_id, item_id
)
SELECT * FROM counted WHERE row_estimate * 1000 >= (SELECT count(*) FROM user_order_log)
