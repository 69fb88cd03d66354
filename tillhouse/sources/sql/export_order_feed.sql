SELECT * REPLACE (
    nullif(uniq_id, '') AS uniq_id,
    nullif(city_name, '') AS city_name,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(item_name, '') AS item_name,
    nullif(status, '') AS status
)
FROM user_order_log
