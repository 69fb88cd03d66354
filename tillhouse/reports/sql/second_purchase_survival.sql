WITH orders AS (
    SELECT * FROM user_order_log QUALIFY row_number() OVER (PARTITION BY uniq_id ORDER BY id) = 1
),
purchases AS (
    SELECT * FROM orders WHERE status = 'shipped' AND customer_id IS NOT NULL AND date_time IS NOT NULL
),
buyers AS (
    SELECT list_sort(list(DISTINCT date_time::DATE)) AS dates
    FROM purchases
    WHERE date_time::DATE BETWEEN DATE '2024-10-07' AND DATE '2025-01-26'
    GROUP BY customer_id
),
durations AS (
    SELECT (coalesce(dates[2], DATE '2025-01-26') - dates[1])::INTEGER AS duration_days, len(dates) > 1 AS repeats
    FROM buyers
),
curve AS (
    SELECT duration_days,
        (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (repeats) AS repeat_count,
        count(*) FILTER (NOT repeats) AS censored_count
    FROM durations
    GROUP BY duration_days
)
SELECT *, product(1 - repeat_count / at_risk) OVER (ORDER BY duration_days) AS survival FROM curve
