WITH delivered AS (
    SELECT *, NULL::DATE AS loaded_on FROM user_order_log
    UNION ALL
    SELECT * FROM user_order_log_inc
),
kept AS (
    SELECT * EXCLUDE (id) FROM delivered QUALIFY row_number() OVER (PARTITION BY loaded_on, uniq_id ORDER BY id) = 1
)
SELECT *, greatest(count(uniq_id) OVER (PARTITION BY uniq_id), 1) AS versions
FROM kept
QUALIFY uniq_id IS NULL OR row_number() OVER (PARTITION BY uniq_id ORDER BY loaded_on DESC NULLS LAST) = 1
