-- Dense daily panel: every account on every calendar day, left-joined to its
-- readings, out-of-range sleep and HRV dropped after the join.
WITH cal AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-30', INTERVAL 1 DAY) g(d)
),
accounts AS (SELECT DISTINCT user_id FROM health_readings),
joined AS (
    SELECT a.user_id, c.date, r.age, r."group", r.sleep_hrs, r.hrv, r.steps, r.stress
    FROM accounts a CROSS JOIN cal c
    LEFT JOIN health_readings r ON r.user_id = a.user_id AND r.date = c.date
)
SELECT user_id, date, CAST(age AS INTEGER) AS age, "group" AS user_group,
    CAST(sleep_hrs AS DOUBLE) AS sleep_hrs, CAST(hrv AS INTEGER) AS hrv,
    CAST(steps AS INTEGER) AS steps, CAST(stress AS INTEGER) AS stress,
    sleep_hrs IS NULL AS is_imputed
FROM joined
WHERE (sleep_hrs IS NULL OR sleep_hrs BETWEEN 0 AND 24) AND (hrv IS NULL OR hrv >= 0)
