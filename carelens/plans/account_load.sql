-- Per account: readings, active days, most readings on one day and share of all readings.
WITH per_day AS (SELECT user_id, date, count(*) AS n FROM health_readings GROUP BY user_id, date)
SELECT user_id, CAST(sum(n) AS BIGINT) AS readings, count(*) AS active_days, max(n) AS max_readings_per_day,
    CAST(sum(n) AS DOUBLE) / (SELECT count(*) FROM health_readings) AS share_of_readings
FROM per_day GROUP BY user_id
