-- County capacity summary with the senior population attached.
WITH summary AS (
    SELECT county, count(*) AS facility_count,
        CAST(sum(approved_beds) AS BIGINT) AS total_approved_beds,
        CAST(sum(occupied_beds) AS BIGINT) AS total_occupied_beds,
        CAST(sum(CASE WHEN occupied_beds IS NOT NULL THEN approved_beds - occupied_beds END) AS BIGINT) AS available_beds,
        round(CAST(sum(CAST(occupancy_rate_pct AS DECIMAL(32,6))) AS DOUBLE) / count(occupancy_rate_pct) * 10.0) / 10.0 AS avg_occupancy_rate_pct
    FROM stg_ltc_facilities
    GROUP BY county
)
SELECT s.*, p.senior_population_65plus FROM summary s LEFT JOIN raw_population p ON s.county = p.county
