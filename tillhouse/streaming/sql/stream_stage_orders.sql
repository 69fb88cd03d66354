SELECT * EXCLUDE (id)
FROM user_order_log_inc
QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY business_date, id) = 1
