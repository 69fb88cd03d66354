WITH declared AS (
    SELECT unnest(['uniq_id', 'city_name', 'first_name', 'last_name', 'item_name', 'status']) AS column_name,
        true AS is_text
    UNION ALL
    SELECT unnest(['id', 'date_time', 'city_id', 'customer_id', 'item_id', 'quantity', 'payment_amount']), false
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM user_order_log) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name,
    (SELECT count(*) FROM user_order_log) AS row_count,
    (SELECT count(*) FROM user_order_log) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
