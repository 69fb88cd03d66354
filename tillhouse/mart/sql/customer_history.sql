WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
flagged AS (
    SELECT *,
        lag(id) OVER in_order IS NULL
            OR first_name IS DISTINCT FROM lag(first_name) OVER in_order
            OR last_name IS DISTINCT FROM lag(last_name) OVER in_order
            OR city_id IS DISTINCT FROM lag(city_id) OVER in_order AS opens
    FROM orders
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY date_time, id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY date_time, id) AS version_no
    FROM flagged
)
SELECT customer_id, version_no, first_name, last_name, city_id,
    min(date_time) AS valid_from,
    lead(min(date_time)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
    count(*) AS order_count
FROM numbered
GROUP BY customer_id, version_no, first_name, last_name, city_id
