-- Next year's seniors per county from those aged 64 and over, and the beds that keep today's density.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (total), row_number() OVER () AS row_number FROM census_ages)
    ON COLUMNS(* EXCLUDE (area_label, row_number)) INTO NAME age VALUE people
),
people AS (
    SELECT trim(area_label, ' 　' || chr(9)) AS label, row_number,
        sum(CAST(coalesce(nullif(replace(people, ',', ''), ''), '0') AS BIGINT)) FILTER (WHERE age <> 'age_64') AS s65,
        sum(CAST(coalesce(nullif(replace(people, ',', ''), ''), '0') AS BIGINT)) AS s64
    FROM cells
    WHERE CAST(regexp_extract(age, '[0-9]+') AS INTEGER) >= 64
    GROUP BY ALL
),
counties AS (
    SELECT trim(split_part(label, '/', 2), ' 　' || chr(9)) AS county,
        CAST(max(s65) FILTER (WHERE label LIKE '113年/%') AS BIGINT) AS now,
        max(s64) FILTER (WHERE label LIKE '113年/%') AS soon,
        max(s64) FILTER (WHERE label LIKE '112年/%') AS past
    FROM people WHERE label LIKE '%/ 性別總計' GROUP BY 1
),
beds AS (SELECT county, CAST(sum(approved_beds) AS BIGINT) AS total_approved_beds FROM stg_ltc_facilities GROUP BY county),
ahead AS (SELECT *, soon * (CAST(now AS DOUBLE) / nullif(past, 0)) AS then_ FROM counties WHERE now IS NOT NULL AND county <> '區域別總計')
SELECT a.county, now AS seniors_2024, then_ AS seniors_2025, total_approved_beds,
    total_approved_beds * (then_ / nullif(now, 0) - 1) AS beds_to_add
FROM ahead a LEFT JOIN beds b ON a.county = b.county
