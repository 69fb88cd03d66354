WITH days AS (
    SELECT table_name, dq_check_name, datetime::DATE AS run_day, bool_or(dq_check_result = 1) AS failed
    FROM dq_checks_results
    WHERE table_name IS NOT NULL AND dq_check_name IS NOT NULL AND datetime IS NOT NULL AND dq_check_result IN (0, 1)
    GROUP BY ALL
),
numbered AS (
    SELECT *,
        count(*) FILTER (NOT failed) OVER (
            PARTITION BY table_name, dq_check_name ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS passes_before
    FROM days
)
SELECT table_name, dq_check_name,
    min(run_day) AS first_day,
    max(run_day) FILTER (failed) AS last_day,
    count(*) FILTER (failed) AS failed_days,
    max(run_day) FILTER (NOT failed) AS recovered_on
FROM numbered
GROUP BY table_name, dq_check_name, passes_before
HAVING bool_or(failed)
