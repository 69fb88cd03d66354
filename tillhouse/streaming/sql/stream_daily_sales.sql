WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT sale_date, city_id,
    (SELECT min(date_id) FROM d_calendar WHERE date_actual = sale_date) AS date_id,
    count(*) AS line_count,
    count(*) FILTER (status = 'refunded') AS refund_count,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_revenue
FROM (SELECT *, date_time::DATE AS sale_date FROM orders WHERE date_time IS NOT NULL)
GROUP BY sale_date, city_id
