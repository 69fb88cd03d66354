WITH log AS (
    SELECT * FROM user_activity_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
batch AS (
    SELECT * FROM user_activity_log_inc
    WHERE business_date = DATE '2025-01-27'
    QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
other_days AS (
    SELECT * FROM log WHERE date_time::DATE IS DISTINCT FROM DATE '2025-01-27'
),
clashes AS (
    SELECT uniq_id FROM other_days JOIN batch USING (uniq_id)
),
staged AS (
    SELECT * EXCLUDE (id) FROM log WHERE EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id) FROM other_days WHERE NOT EXISTS (SELECT 1 FROM clashes)
    UNION ALL
    SELECT * EXCLUDE (id, business_date) FROM batch WHERE NOT EXISTS (SELECT 1 FROM clashes)
)
SELECT * FROM staged
