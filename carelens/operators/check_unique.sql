-- Facility ids held by more than one cleaned listing.
SELECT facility_id, count(*) AS occurrences FROM stg_ltc_facilities
WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
