-- Least-squares line of daily HRV on sleep hours per cohort label.
WITH pairs AS (
    SELECT user_group AS g, sleep_hrs AS x, hrv AS y FROM stg_health_records
    WHERE NOT is_imputed AND sleep_hrs IS NOT NULL AND hrv IS NOT NULL AND user_group IS NOT NULL
)
SELECT g AS user_group, count(*) AS n,
    CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM pairs GROUP BY g
