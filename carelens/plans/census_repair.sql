-- The census in long form; blank cells follow from the other two sexes or from the row's total.
WITH cells AS (
    UNPIVOT (SELECT * FROM census_ages) ON COLUMNS(* EXCLUDE (area_label)) INTO NAME age VALUE cell
),
-- UNPIVOT leaves out NULL cells, so the rows and ages are paired anew below.
named AS (
    SELECT *, regexp_extract(area_label, '^[\s　]*([0-9]+)年', 1) AS period, regexp_extract(area_label, '年[\s　]*([0-9]+)月[\s　]*/', 1) AS in_month,
        trim(split_part(area_label, '/', 2), ' 　' || chr(9)) AS area, trim(split_part(area_label, '/', 3), ' 　' || chr(9)) AS sex
    FROM (SELECT DISTINCT area_label FROM census_ages)
    WHERE regexp_full_match(area_label, '[\s　]*[0-9]+年([\s　]*[0-9]+月)?[\s　]*/[^/]*/[\s　]*(性別總計|男|女)[\s　]*')
),
places AS (
    SELECT DISTINCT CAST(period AS BIGINT) + 1911 AS year, CAST(nullif(in_month, '') AS INTEGER) AS month, area, sex, unnest(range(-1, 101)) AS age FROM named
),
counts AS (
    SELECT CAST(period AS BIGINT) + 1911 AS year, CAST(nullif(in_month, '') AS INTEGER) AS month, area, sex,
        CASE WHEN age = 'total' THEN -1 ELSE CAST(regexp_extract(age, '[0-9]+') AS INTEGER) END AS age,
        max(CAST(nullif(replace(cell, ',', ''), '') AS BIGINT)) AS people
    FROM cells JOIN named USING (area_label) GROUP BY ALL
),
given AS (
    SELECT p.*, c.people FROM places p LEFT JOIN counts c
    ON p.year = c.year AND p.month IS NOT DISTINCT FROM c.month AND p.area = c.area AND p.sex = c.sex AND p.age = c.age
),
sexes AS (
    SELECT year, month, area, age, max(people) FILTER (WHERE sex = '性別總計') AS b, max(people) FILTER (WHERE sex = '男') AS m, max(people) FILTER (WHERE sex = '女') AS w
    FROM given GROUP BY ALL
),
rests AS (
    SELECT year, month, area, sex, count(*) FILTER (WHERE age >= 0 AND people IS NULL) AS blanks,
        max(people) FILTER (WHERE age < 0) - coalesce(sum(people) FILTER (WHERE age >= 0), 0) AS rest
    FROM given GROUP BY ALL
),
found AS (
    SELECT g.*, CASE g.sex WHEN '性別總計' THEN m + w WHEN '男' THEN b - w ELSE b - m END AS from_sexes,
        CASE WHEN blanks = 1 OR rest = 0 THEN rest END AS from_total
    FROM given g
    JOIN sexes s ON g.year = s.year AND g.month IS NOT DISTINCT FROM s.month AND g.area = s.area AND g.age = s.age
    JOIN rests r ON g.year = r.year AND g.month IS NOT DISTINCT FROM r.month AND g.area = r.area AND g.sex = r.sex
    WHERE g.age >= 0
)
SELECT year, month, area, sex, age,
    CAST(CASE WHEN people IS NOT NULL THEN people WHEN from_sexes >= 0 THEN from_sexes WHEN from_total >= 0 THEN from_total END AS BIGINT) AS people,
    CASE WHEN people IS NOT NULL THEN 'given' WHEN from_sexes >= 0 THEN 'sexes' WHEN from_total >= 0 THEN 'total' ELSE 'missing' END AS source
FROM found
