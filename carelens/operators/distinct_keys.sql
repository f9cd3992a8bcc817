-- Distinct account, cohort and age combinations of the raw readings.
SELECT DISTINCT user_id, "group", age FROM health_readings
