SELECT * EXCLUDE (id), date_time::DATE AS business_date
FROM user_order_log
QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
