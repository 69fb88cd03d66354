WITH days AS (
    SELECT unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE, INTERVAL 1 DAY))::DATE AS date_actual
    FROM user_order_log
)
SELECT year(date_actual) * 10000 + month(date_actual) * 100 + day(date_actual) AS date_id, date_actual
FROM days ANTI JOIN d_calendar USING (date_actual)
