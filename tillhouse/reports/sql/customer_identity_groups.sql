WITH RECURSIVE orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
sightings AS (
    SELECT DISTINCT customer_id, city_id,
        nullif(lower(trim(first_name, ' ')), '') AS given_name,
        nullif(lower(trim(last_name, ' ')), '') AS family_name
    FROM (SELECT customer_id, first_name, last_name, city_id FROM orders UNION ALL SELECT * FROM d_customer)
),
links AS (
    SELECT DISTINCT one.customer_id AS one_id, other.customer_id AS other_id
    FROM sightings AS one JOIN sightings AS other USING (city_id, given_name, family_name)
),
reached (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM sightings WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other_id FROM reached JOIN links ON one_id = reached_id
)
SELECT customer_id, min(reached_id) AS group_id, count(reached_id) AS group_size FROM reached GROUP BY customer_id
