WITH log AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
batch AS (
    SELECT * FROM user_order_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
other_days AS (
    SELECT * FROM log WHERE date_time::DATE IS DISTINCT FROM DATE '2025-01-27'
),
clashes AS (
    SELECT uniq_id FROM other_days JOIN batch USING (uniq_id)
),
staged AS (
    SELECT * EXCLUDE (id) FROM log WHERE EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id) FROM other_days WHERE NOT EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id, business_date) FROM batch WHERE NOT EXISTS (SELECT 1 FROM clashes)
),
touched AS (
    SELECT date_time::DATE AS sale_date FROM batch WHERE date_time IS NOT NULL
    UNION
    SELECT DATE '2025-01-27'
),
lines AS (
    SELECT side, date_time::DATE AS sale_date,
        CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM (SELECT 'old' AS side, * EXCLUDE (id) FROM log UNION ALL SELECT 'new', * FROM staged)
)
SELECT sale_date,
    count(*) FILTER (side = 'old') AS old_lines,
    count(*) FILTER (side = 'new') AS new_lines,
    coalesce(sum(net) FILTER (side = 'old'), 0)::DECIMAL(24, 2) AS old_net,
    coalesce(sum(net) FILTER (side = 'new'), 0)::DECIMAL(24, 2) AS new_net
FROM touched LEFT JOIN lines USING (sale_date)
GROUP BY sale_date
