-- Reading columns typed and renamed into the silver layout.
SELECT user_id, date, CAST(age AS INTEGER) AS age, "group" AS user_group, CAST(sleep_hrs AS DOUBLE) AS sleep_hrs,
    CAST(hrv AS INTEGER) AS hrv, CAST(steps AS INTEGER) AS steps, CAST(stress AS INTEGER) AS stress
FROM health_readings
