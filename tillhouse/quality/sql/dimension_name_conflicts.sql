WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
spellings AS (
    SELECT 'city' AS dimension, city_id AS key_id, city_name AS spelling, count(*) AS uses FROM orders GROUP BY ALL
    UNION ALL
    SELECT 'item', item_id, item_name, count(*) FROM orders GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id, first_name || ' ' || last_name, count(*) FROM orders GROUP BY ALL
)
SELECT dimension, key_id,
    count(*) AS name_count,
    first(spelling ORDER BY uses DESC, spelling) AS usual_name,
    count(DISTINCT lower(replace(spelling, ' ', ''))) = 1 AS cosmetic
FROM spellings
WHERE key_id IS NOT NULL AND spelling IS NOT NULL
GROUP BY dimension, key_id
HAVING count(*) > 1
