-- County labels that name the same county in different spellings.
WITH labels AS (
    SELECT replace(regexp_replace(county, '^[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+|[\p{Zs}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+$', '', 'g'), '台', '臺') AS canonical_county,
        county, count(*) AS listings
    FROM care_facilities WHERE county IS NOT NULL
    GROUP BY ALL
),
spread AS (SELECT canonical_county, count(*) AS variants FROM labels GROUP BY canonical_county HAVING count(*) > 1)
SELECT l.canonical_county, l.county, l.listings, s.variants FROM labels l JOIN spread s USING (canonical_county)
