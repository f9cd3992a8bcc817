-- Facility listings with positive approved capacity.
SELECT * FROM care_facilities WHERE approved_beds > 0
