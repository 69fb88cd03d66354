SELECT uniq_id,
    count(*) AS row_count,
    count(DISTINCT row(
        date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name, quantity,
        payment_amount, status
    )) AS variant_count,
    min(id) AS kept_id,
    max(id) AS last_id,
    first(payment_amount ORDER BY id) AS kept_amount,
    last(payment_amount ORDER BY id) AS last_amount
FROM user_order_log
WHERE uniq_id IS NOT NULL
GROUP BY uniq_id
HAVING count(*) > 1
