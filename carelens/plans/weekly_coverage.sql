-- Per account and week: calendar days, observed days and coverage.
WITH days AS (
    SELECT user_id, date, max(CAST(NOT is_imputed AS INTEGER)) AS observed
    FROM stg_health_records GROUP BY user_id, date
),
weeks AS (
    SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(observed) AS BIGINT) AS observed_days
    FROM days GROUP BY ALL
),
sized AS (
    SELECT *, date_diff('day', greatest(DATE '2024-01-01', week_start), least(DATE '2024-03-31', week_start + 7)) AS calendar_days FROM weeks
)
SELECT user_id, week_start, calendar_days, observed_days, observed_days::DOUBLE / calendar_days AS coverage FROM sized
