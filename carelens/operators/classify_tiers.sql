-- Shortage tier of each county's bed density.
SELECT county, beds_per_1000_seniors,
    CASE WHEN beds_per_1000_seniors IS NULL THEN NULL
         WHEN beds_per_1000_seniors < 2.5 THEN 'severe'
         WHEN beds_per_1000_seniors < 4 THEN 'low'
         ELSE 'ample' END AS tier
FROM gold_ltc_gap
