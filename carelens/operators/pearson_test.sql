-- Pearson correlation of daily sleep and HRV per cohort label, with p-value.
WITH pairs AS (
    SELECT user_group AS g, sleep_hrs AS x, hrv AS y FROM stg_health_records
    WHERE NOT is_imputed AND sleep_hrs IS NOT NULL AND hrv IS NOT NULL AND user_group IS NOT NULL
),
stats AS (
    SELECT g, count(*) AS n, greatest(-1.0, least(1.0, regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0))) AS r
    FROM pairs GROUP BY g
),
t_in AS (
    SELECT g AS k, r * sqrt((n - 2) / (1 - r * r)) AS t, n - 2.0 AS dof FROM stats WHERE n >= 3 AND abs(r) < 1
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
SELECT s.g AS user_group, CAST(s.n AS BIGINT) AS n, CASE WHEN s.n < 2 THEN NULL ELSE s.r END AS r,
    CASE WHEN s.n < 3 OR s.r IS NULL THEN NULL WHEN abs(s.r) >= 1 THEN 0.0 ELSE t_out.p END AS p
FROM stats s LEFT JOIN t_out ON t_out.k = s.g
