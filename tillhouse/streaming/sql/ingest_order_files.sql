SELECT * EXCLUDE (business_date) FROM user_order_log_inc
