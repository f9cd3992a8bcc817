-- Distinct facility counties numbered from 0 in code-point order, NULL last.
SELECT county, CAST(row_number() OVER (ORDER BY county ASC NULLS LAST) - 1 AS BIGINT) AS idx
    FROM (SELECT DISTINCT county FROM stg_ltc_facilities)
