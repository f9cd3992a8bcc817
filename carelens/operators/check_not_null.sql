-- NULL count per column of the daily panel.
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE date IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE age IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'user_group' AS column_name, CAST(count(*) FILTER (WHERE user_group IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE user_group IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'sleep_hrs' AS column_name, CAST(count(*) FILTER (WHERE sleep_hrs IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE sleep_hrs IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'hrv' AS column_name, CAST(count(*) FILTER (WHERE hrv IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE hrv IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'steps' AS column_name, CAST(count(*) FILTER (WHERE steps IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE steps IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'stress' AS column_name, CAST(count(*) FILTER (WHERE stress IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE stress IS NULL) = 0 AS passed FROM stg_health_records
UNION ALL
SELECT 'is_imputed' AS column_name, CAST(count(*) FILTER (WHERE is_imputed IS NULL) AS BIGINT) AS failures, count(*) FILTER (WHERE is_imputed IS NULL) = 0 AS passed FROM stg_health_records
