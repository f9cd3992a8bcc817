-- Welch's t-test of daily HRV, seniors against the middle-aged.
WITH sides AS (
    SELECT
        count(v) FILTER (WHERE g = 'senior') AS n_a,
        CAST(sum(v) FILTER (WHERE g = 'senior') AS DOUBLE) / count(v) FILTER (WHERE g = 'senior') AS mean_a,
        var_samp(v) FILTER (WHERE g = 'senior') AS var_a,
        count(v) FILTER (WHERE g = 'midage') AS n_b,
        CAST(sum(v) FILTER (WHERE g = 'midage') AS DOUBLE) / count(v) FILTER (WHERE g = 'midage') AS mean_b,
        var_samp(v) FILTER (WHERE g = 'midage') AS var_b
    FROM (SELECT user_group AS g, hrv AS v FROM stg_health_records WHERE NOT is_imputed AND hrv IS NOT NULL AND user_group IN ('senior', 'midage'))
),
t_in AS (
    SELECT 'w' AS k,
        (mean_a - mean_b) / nullif(sqrt(var_a / n_a + var_b / n_b), 0) AS t,
        pow(var_a / n_a + var_b / n_b, 2) / nullif(pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1), 0) AS dof
    FROM sides
),
t_grid AS (
    SELECT i, CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wgt
    FROM range(0, 20001) r(i)
),
t_out AS (
    SELECT k,
        CASE
            WHEN t IS NULL OR dof IS NULL OR dof <= 0 OR isnan(t) THEN NULL
            WHEN t = 0 THEN 1.0
            ELSE 2.0 / 60000.0 * sum(wgt * CASE WHEN i = 0 THEN 0.0 ELSE
                4.0 * abs(t) / pow(i / 20000.0, 5) * exp(
                    lgamma((dof + 1) / 2) - lgamma(dof / 2) - 0.5 * ln(dof * pi())
                    - (dof + 1) / 2 * ln(1 + pow(abs(t) / pow(i / 20000.0, 4), 2) / dof)) END)
        END AS p
    FROM t_in CROSS JOIN t_grid
    GROUP BY k, t, dof
)
SELECT 'senior' AS group_a, 'midage' AS group_b,
    CAST(n_a AS BIGINT) AS n_a, mean_a, sqrt(var_a) AS std_a,
    CAST(n_b AS BIGINT) AS n_b, mean_b, sqrt(var_b) AS std_b,
    t_in.t AS t_stat, t_in.dof AS df, t_out.p AS p_value,
    CASE WHEN t_out.p IS NULL THEN NULL WHEN t_out.p < 0.001 THEN 'highly significant'
         WHEN t_out.p < 0.05 THEN 'significant' ELSE 'not significant' END AS verdict
FROM sides CROSS JOIN t_in JOIN t_out ON t_out.k = t_in.k
