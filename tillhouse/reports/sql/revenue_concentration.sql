WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
ranked AS (
    SELECT customer_id,
        sum(net)::DECIMAL(24, 2) AS net_revenue,
        row_number() OVER in_order AS place,
        sum(sum(net)) OVER in_order AS so_far,
        sum(sum(net)) OVER () AS overall
    FROM orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(net) > 0
    WINDOW in_order AS (ORDER BY sum(net) DESC, customer_id)
)
SELECT customer_id, net_revenue, place, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - net_revenue) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - net_revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
