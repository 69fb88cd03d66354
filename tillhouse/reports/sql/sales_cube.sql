WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT grouping(week_start, city_id, item_id)::INTEGER AS rollup_level, week_start, city_id, item_id,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_revenue
FROM (SELECT *, date_trunc('week', date_time)::DATE AS week_start FROM orders)
GROUP BY CUBE (week_start, city_id, item_id)
HAVING count(*) > 0
