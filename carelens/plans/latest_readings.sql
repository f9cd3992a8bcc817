-- One reading per account and day: the latest upload, ties broken by the other columns.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, date
        ORDER BY uploaded_at DESC, age DESC NULLS LAST, "group" DESC NULLS LAST, sleep_hrs DESC NULLS LAST,
            hrv DESC NULLS LAST, steps DESC NULLS LAST, stress DESC NULLS LAST
    ) AS rn
    FROM health_readings WHERE user_id IS NOT NULL
)
SELECT user_id, date, age, "group", sleep_hrs, hrv, steps, stress, uploaded_at FROM ranked WHERE rn = 1
UNION ALL
SELECT user_id, date, age, "group", sleep_hrs, hrv, steps, stress, uploaded_at FROM health_readings WHERE user_id IS NULL
