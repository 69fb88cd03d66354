WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
)
SELECT refund.uniq_id AS refund_key, refund.customer_id, refund.item_id, refund.payment_amount AS refund_amount,
    sale.uniq_id AS sale_key, sale.date_time AS sale_time, sale.payment_amount AS sale_amount,
    (refund.date_time::DATE - sale.date_time::DATE)::INTEGER AS days_to_refund
FROM orders AS refund
LEFT JOIN orders AS sale
    ON sale.status = 'shipped'
    AND sale.customer_id = refund.customer_id
    AND sale.item_id = refund.item_id
    AND sale.date_time <= refund.date_time
WHERE refund.status = 'refunded'
QUALIFY row_number() OVER (PARTITION BY refund.id ORDER BY sale.date_time DESC, sale.id DESC) = 1
