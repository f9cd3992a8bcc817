-- Upload lag in days with shares and cumulative shares.
WITH c AS (
    SELECT CAST(CAST(uploaded_at AS DATE) - date AS INTEGER) AS lag_days, count(*) AS readings
    FROM health_readings GROUP BY 1
)
SELECT lag_days, readings, readings / sum(readings) OVER () AS share,
    sum(readings) OVER (ORDER BY lag_days ROWS UNBOUNDED PRECEDING) / sum(readings) OVER () AS cumulative_share
FROM c WHERE lag_days IS NOT NULL
