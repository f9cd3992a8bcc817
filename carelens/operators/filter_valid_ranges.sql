-- Readings with missing or physically possible sleep and HRV.
SELECT * FROM health_readings
WHERE (sleep_hrs IS NULL OR sleep_hrs BETWEEN 0 AND 24) AND (hrv IS NULL OR hrv >= 0)
