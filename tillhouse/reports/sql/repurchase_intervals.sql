WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id, item_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT customer_id, item_id, date_time::DATE AS sale_date FROM purchases)
)
SELECT item_id,
    count(DISTINCT customer_id) AS repeat_customers,
    count(*) AS gap_count,
    avg(gap) AS mean_days,
    quantile_cont(gap, 0.5) AS median_days,
    quantile_cont(gap, 0.9) AS p90_days
FROM gaps
WHERE item_id IS NOT NULL AND gap IS NOT NULL
GROUP BY item_id
