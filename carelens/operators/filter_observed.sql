-- Observed panel rows of the senior cohort.
SELECT * FROM stg_health_records WHERE NOT is_imputed AND user_group = 'senior'
