-- Failures of the 35 declared column rules on the silver and gold tables.
WITH failures AS (
    SELECT 'stg_health_records' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE user_id IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'date' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE date IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'user_group' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE user_group IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'sleep_hrs' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE sleep_hrs IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'hrv' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE hrv IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'steps' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE steps IS NULL
    UNION ALL SELECT 'stg_health_records' AS table_name, 'stress' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_health_records WHERE stress IS NULL
    UNION ALL SELECT 'stg_ltc_facilities' AS table_name, 'facility_id' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_ltc_facilities WHERE facility_id IS NULL
    UNION ALL SELECT 'stg_ltc_facilities' AS table_name, 'county' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_ltc_facilities WHERE county IS NULL
    UNION ALL SELECT 'stg_ltc_facilities' AS table_name, 'facility_type' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_ltc_facilities WHERE facility_type IS NULL
    UNION ALL SELECT 'stg_ltc_facilities' AS table_name, 'approved_beds' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_ltc_facilities WHERE approved_beds IS NULL
    UNION ALL SELECT 'stg_ltc_facilities' AS table_name, 'occupancy_rate_pct' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM stg_ltc_facilities WHERE occupancy_rate_pct IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'county' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE county IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'facility_count' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE facility_count IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'total_approved_beds' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE total_approved_beds IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'available_beds' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE available_beds IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'avg_occupancy_rate_pct' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE avg_occupancy_rate_pct IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'senior_population_65plus' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE senior_population_65plus IS NULL
    UNION ALL SELECT 'gold_ltc_gap' AS table_name, 'beds_per_1000_seniors' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_gap WHERE beds_per_1000_seniors IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE user_id IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'user_group' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE user_group IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'week_start' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE week_start IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'avg_hrv' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE avg_hrv IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'avg_steps' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE avg_steps IS NULL
    UNION ALL SELECT 'gold_health_weekly' AS table_name, 'avg_stress' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_health_weekly WHERE avg_stress IS NULL
    UNION ALL SELECT 'gold_ltc_health_cross' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_health_cross WHERE user_id IS NULL
    UNION ALL SELECT 'gold_ltc_health_cross' AS table_name, 'county' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_health_cross WHERE county IS NULL
    UNION ALL SELECT 'gold_ltc_health_cross' AS table_name, 'avg_stress' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_health_cross WHERE avg_stress IS NULL
    UNION ALL SELECT 'gold_ltc_health_cross' AS table_name, 'avg_steps' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_health_cross WHERE avg_steps IS NULL
    UNION ALL SELECT 'gold_ltc_health_cross' AS table_name, 'is_high_risk' AS column_name, 'not_null' AS rule, CAST(count(*) AS BIGINT) AS failures FROM gold_ltc_health_cross WHERE is_high_risk IS NULL
    UNION ALL SELECT 'stg_ltc_facilities', 'facility_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT facility_id FROM stg_ltc_facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1)
    UNION ALL SELECT 'gold_ltc_gap', 'county', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT county FROM gold_ltc_gap WHERE county IS NOT NULL GROUP BY county HAVING count(*) > 1)
    UNION ALL SELECT 'gold_ltc_health_cross', 'user_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM gold_ltc_health_cross WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_health_records', 'user_group', 'accepted_values', CAST(count(DISTINCT user_group) AS BIGINT) FROM stg_health_records WHERE user_group IS NOT NULL AND user_group NOT IN ('senior', 'midage', 'healthy')
    UNION ALL SELECT 'stg_ltc_facilities', 'facility_type', 'accepted_values', CAST(count(DISTINCT facility_type) AS BIGINT) FROM stg_ltc_facilities WHERE facility_type IS NOT NULL AND facility_type NOT IN ('居家式', '社區式', '機構式')
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM failures
