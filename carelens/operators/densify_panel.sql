-- Readings left-joined onto the account-day grid.
WITH grid AS (
    SELECT a.user_id, CAST(d AS DATE) AS date
    FROM (SELECT DISTINCT user_id FROM health_readings) a
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-30', INTERVAL 1 DAY) g(d)
)
SELECT g.user_id, g.date, r.age, r."group", r.sleep_hrs, r.hrv, r.steps, r.stress
FROM grid g LEFT JOIN health_readings r ON r.user_id = g.user_id AND r.date = g.date
