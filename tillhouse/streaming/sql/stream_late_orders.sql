WITH kept AS (
    SELECT * FROM user_order_log_inc QUALIFY row_number() OVER (PARTITION BY business_date, uniq_id ORDER BY id) = 1
),
timed AS (
    SELECT business_date, uniq_id, date_time,
        (SELECT max(date_time) FROM kept AS earlier WHERE earlier.business_date < kept.business_date)
            - INTERVAL 24 HOUR AS horizon
    FROM kept
)
SELECT *, CASE WHEN date_time IS NULL THEN 'undated' ELSE 'late' END AS reason
FROM timed
WHERE date_time IS NULL OR date_time < horizon
