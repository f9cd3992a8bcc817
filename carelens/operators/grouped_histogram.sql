-- 40-bin histogram of daily HRV per cohort over each cohort's own range.
WITH vals AS (
    SELECT user_group, CAST(hrv AS DOUBLE) AS v FROM stg_health_records
    WHERE NOT is_imputed AND hrv IS NOT NULL AND user_group IN ('senior', 'midage')
),
rng AS (
    SELECT user_group,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY user_group
),
bins AS (
    SELECT r.user_group, CAST(b AS INTEGER) AS bin,
        lo + (b - 1) * ((hi - lo) / 40.0) AS bin_lo,
        CASE WHEN b = 40 THEN hi ELSE lo + b * ((hi - lo) / 40.0) END AS bin_hi
    FROM rng r CROSS JOIN range(1, 41) t(b)
)
SELECT b.user_group, b.bin, b.bin_lo, b.bin_hi,
    CAST(count(v.v) AS BIGINT) AS count
FROM bins b
LEFT JOIN vals v ON v.user_group = b.user_group
    AND v.v >= b.bin_lo AND (v.v < b.bin_hi OR (b.bin = 40 AND v.v <= b.bin_hi))
GROUP BY b.user_group, b.bin, b.bin_lo, b.bin_hi
