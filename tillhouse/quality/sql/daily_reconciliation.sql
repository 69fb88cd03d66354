WITH delivered AS (
    SELECT *, date_time::DATE AS sale_date,
        CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net,
        row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1 AS kept
    FROM user_order_log
)
SELECT sale_date,
    count(*) AS raw_rows,
    count(*) FILTER (kept) AS staged_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND (customer_id IS NULL OR item_id IS NULL)) AS unkeyed_rows,
    coalesce(sum(net) FILTER (kept AND status IS DISTINCT FROM 'refunded'), 0)::DECIMAL(24, 2) AS gross_amount,
    coalesce(sum(-net) FILTER (kept AND status = 'refunded'), 0)::DECIMAL(24, 2) AS refund_amount,
    coalesce(sum(net) FILTER (kept), 0)::DECIMAL(24, 2) AS net_amount,
    (sale_date IN (SELECT date_actual FROM d_calendar)) IS TRUE AS in_calendar
FROM delivered
GROUP BY sale_date
