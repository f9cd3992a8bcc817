-- County capacity and care beds per 1,000 seniors, lowest first.
WITH summary AS (
    SELECT county, count(*) AS facility_count,
        CAST(sum(approved_beds) AS BIGINT) AS total_approved_beds,
        CAST(sum(occupied_beds) AS BIGINT) AS total_occupied_beds,
        CAST(sum(CASE WHEN occupied_beds IS NOT NULL THEN approved_beds - occupied_beds END) AS BIGINT) AS available_beds,
        round(CAST(sum(CAST(occupancy_rate_pct AS DECIMAL(32,6))) AS DOUBLE) / count(occupancy_rate_pct) * 10.0) / 10.0 AS avg_occupancy_rate_pct
    FROM stg_ltc_facilities
    GROUP BY county
),
joined AS (
    SELECT s.*, p.senior_population_65plus
    FROM summary s LEFT JOIN raw_population p ON s.county = p.county
)
SELECT county, facility_count, total_approved_beds, total_occupied_beds, available_beds,
    avg_occupancy_rate_pct,
    round(CAST(available_beds AS DOUBLE) / CAST(nullif(total_approved_beds, 0) AS DOUBLE) * 100.0 * 10.0) / 10.0 AS available_rate_pct,
    senior_population_65plus,
    round(CAST(total_approved_beds AS DOUBLE) / CAST(nullif(senior_population_65plus, 0) AS DOUBLE) * 1000.0 * 100.0) / 100.0 AS beds_per_1000_seniors
FROM joined
ORDER BY beds_per_1000_seniors ASC NULLS LAST, county ASC NULLS LAST
