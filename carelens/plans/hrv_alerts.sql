-- Days whose HRV lies two deviations or more below the account's last 28 calendar days.
WITH days AS (
    SELECT user_id, date, avg(hrv) AS day_hrv FROM stg_health_records
    WHERE NOT is_imputed AND user_id IS NOT NULL AND hrv IS NOT NULL GROUP BY user_id, date
),
scored AS (
    SELECT a.user_id, a.date, a.day_hrv, count(*) AS baseline_days, avg(b.day_hrv) AS baseline_mean,
        stddev_samp(b.day_hrv) AS baseline_std, min(b.day_hrv) < max(b.day_hrv) AS varies
    FROM days a JOIN days b ON a.user_id = b.user_id AND b.date BETWEEN a.date - 28 AND a.date - 1
    GROUP BY a.user_id, a.date, a.day_hrv
)
SELECT user_id, date, day_hrv, baseline_days, baseline_mean, baseline_std,
    round((day_hrv - baseline_mean) / baseline_std * 100) / 100 AS z_score
FROM scored
WHERE baseline_days >= 14 AND varies AND round((day_hrv - baseline_mean) / baseline_std * 100) / 100 <= -2
