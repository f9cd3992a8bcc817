-- Size, mean and sample standard deviation of daily HRV per cohort label.
SELECT user_group, count(hrv) AS n, CAST(sum(hrv) AS DOUBLE) / count(hrv) AS mean_hrv,
    CASE WHEN count(hrv) >= 2 THEN stddev_samp(hrv) END AS std_hrv
FROM stg_health_records
WHERE NOT is_imputed
GROUP BY user_group
