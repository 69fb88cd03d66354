WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
batch AS (
    SELECT * FROM user_order_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
sides AS (
    SELECT 'removed' AS side, * EXCLUDE (id) FROM orders WHERE date_time::DATE = DATE '2025-01-27'
    UNION ALL
    SELECT 'added', * EXCLUDE (id, business_date) FROM batch
),
one_sided AS (
    SELECT * EXCLUDE (side), min(side) AS only_side,
        CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM sides
    WHERE uniq_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT uniq_id,
    CASE WHEN count(*) = 2 THEN 'changed' ELSE min(only_side) END AS change_type,
    min(net) FILTER (only_side = 'removed') AS old_net,
    min(net) FILTER (only_side = 'added') AS new_net
FROM one_sided
GROUP BY uniq_id
