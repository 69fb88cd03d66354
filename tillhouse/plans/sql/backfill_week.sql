-- Runs the days one by one. Each step holds the staged rows of both logs, and one report row per log.
WITH RECURSIVE delivered AS (
    SELECT 'user_order_log' AS table_name, NULL::DATE AS business_date, id, uniq_id, date_time FROM user_order_log
    UNION ALL
    SELECT 'user_order_log', business_date, id, uniq_id, date_time FROM user_order_log_inc
    UNION ALL
    SELECT 'user_activity_log', NULL, id, uniq_id, date_time FROM user_activity_log
    UNION ALL
    SELECT 'user_activity_log', business_date, id, uniq_id, date_time FROM user_activity_log_inc
),
kept AS (
    SELECT table_name, business_date, uniq_id, date_time::DATE AS row_date
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY table_name, business_date, uniq_id ORDER BY id) = 1
),
steps (table_name, run_day, kind, uniq_id, row_date, outcome, batch_rows, rows_removed) AS (
    SELECT *, NULL::VARCHAR, 0::BIGINT, 0::BIGINT
    FROM (
        SELECT table_name, DATE '2025-01-26', 'staged', uniq_id, row_date FROM kept WHERE business_date IS NULL
        UNION ALL
        SELECT unnest(['user_order_log', 'user_activity_log']), DATE '2025-01-26', 'report', NULL, NULL
    )
    UNION ALL
    (
        WITH candidates AS (
            SELECT table_name, run_day + 1 AS run_day, kind, uniq_id, row_date
            FROM steps
            WHERE run_day < DATE '2025-02-02'
            UNION ALL
            SELECT kept.table_name, kept.business_date, 'batch', kept.uniq_id, kept.row_date
            FROM steps JOIN kept ON kept.table_name = steps.table_name AND kept.business_date = steps.run_day + 1
            WHERE steps.kind = 'report' AND steps.run_day < DATE '2025-02-02'
        ),
        marked AS (
            SELECT *,
                kind = 'staged' AND row_date IS NOT DISTINCT FROM run_day AS replaced,
                count(uniq_id) FILTER (kind = 'staged' AND row_date IS DISTINCT FROM run_day)
                    OVER (PARTITION BY table_name, uniq_id) AS held_elsewhere
            FROM candidates
        ),
        decided AS (
            SELECT *,
                count(*) FILTER (kind = 'batch') OVER same_log AS arriving,
                count(*) FILTER (replaced) OVER same_log AS leaving,
                bool_or(kind = 'batch' AND held_elsewhere > 0) OVER same_log AS clash
            FROM marked
            WINDOW same_log AS (PARTITION BY table_name)
        )
        SELECT table_name, run_day, CASE WHEN kind = 'report' THEN kind ELSE 'staged' END, uniq_id, row_date,
            CASE WHEN arriving = 0 THEN 'missing' WHEN clash THEN 'skipped' ELSE 'loaded' END,
            arriving,
            CASE WHEN arriving = 0 OR clash THEN 0 ELSE leaving END
        FROM decided
        WHERE CASE WHEN arriving = 0 OR clash THEN kind <> 'batch' ELSE NOT replaced END
    )
)
SELECT table_name, run_day AS business_date, outcome, batch_rows, rows_removed,
    count(*) FILTER (kind = 'staged') AS staged_rows
FROM steps
WHERE outcome IS NOT NULL
GROUP BY ALL
