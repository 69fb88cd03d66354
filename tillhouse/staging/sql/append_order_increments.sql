WITH RECURSIVE kept AS (
    SELECT * FROM user_order_log_inc QUALIFY row_number() OVER (PARTITION BY business_date, uniq_id ORDER BY id) = 1
),
runs (run_day, appended) AS (
    SELECT min(business_date), []::DATE[] FROM kept
    UNION ALL
    SELECT run_day + 1,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM kept AS batch JOIN kept AS earlier USING (uniq_id)
                WHERE batch.business_date = run_day AND list_contains(appended, earlier.business_date)
            ) THEN appended
            ELSE list_append(appended, run_day)
        END
    FROM runs
    WHERE run_day <= (SELECT max(business_date) FROM kept)
)
SELECT * EXCLUDE (id, business_date), business_date AS loaded_on
FROM kept
WHERE business_date IN (SELECT unnest(appended) FROM runs)
