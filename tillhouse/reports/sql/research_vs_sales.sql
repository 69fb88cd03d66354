WITH orders AS (
    SELECT *, CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net
    FROM user_order_log
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
cities AS (
    SELECT city_id,
        coalesce(sum(amount), 0)::DECIMAL(24, 2) AS research_amount,
        coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_revenue
    FROM (SELECT city_id, amount FROM customer_research UNION ALL BY NAME SELECT city_id, net FROM orders)
    WHERE city_id IS NOT NULL
    GROUP BY city_id
),
segments AS (
    SELECT city_id, segment AS top_segment
    FROM customer_research
    WHERE segment IS NOT NULL AND amount IS NOT NULL
    GROUP BY city_id, segment
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY sum(amount) DESC, segment) = 1
)
SELECT city_id, research_amount, net_revenue,
    CASE WHEN research_amount > 0 THEN net_revenue::DOUBLE / research_amount::DOUBLE END AS capture_rate,
    top_segment
FROM cities LEFT JOIN segments USING (city_id)
