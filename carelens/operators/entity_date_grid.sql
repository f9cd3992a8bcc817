-- Every account paired with every calendar day.
SELECT a.user_id, CAST(d AS DATE) AS date
FROM (SELECT DISTINCT user_id FROM health_readings) a
CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-30', INTERVAL 1 DAY) g(d)
