-- Facility labels stripped of surrounding Unicode space separators.
SELECT facility_id, facility_name,
    regexp_replace(county, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS county,
    regexp_replace(district, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS district,
    regexp_replace(facility_type, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS facility_type,
    approved_beds, occupied_beds, address, phone
FROM care_facilities
