-- Readings flagged when sleep is missing.
SELECT *, sleep_hrs IS NULL AS is_imputed FROM health_readings
