-- Cohort labels outside the accepted list.
SELECT user_group, count(*) AS occurrences FROM stg_health_records
WHERE user_group IS NOT NULL AND user_group NOT IN ('senior', 'midage', 'healthy')
GROUP BY user_group
