-- Input rows the silver layer discards, by first reason.
WITH r AS (
    SELECT CASE
        WHEN user_id IS NULL THEN 'null_user'
        WHEN date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-30' THEN 'out_of_calendar'
        WHEN sleep_hrs IS NOT NULL AND sleep_hrs NOT BETWEEN 0 AND 24 THEN 'sleep_out_of_range'
        WHEN hrv < 0 THEN 'hrv_negative'
    END AS reason
    FROM health_readings
)
SELECT 'health_readings' AS table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'care_facilities', 'beds_not_positive', CAST(count(*) AS BIGINT) FROM care_facilities
WHERE approved_beds IS NULL OR approved_beds <= 0 HAVING count(*) > 0
