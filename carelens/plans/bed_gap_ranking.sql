-- Counties by bed density with shortage tier and the median density.
SELECT county, beds_per_1000_seniors, senior_population_65plus,
    CASE WHEN beds_per_1000_seniors IS NULL THEN NULL
         WHEN beds_per_1000_seniors < 2.5 THEN 'severe'
         WHEN beds_per_1000_seniors < 4 THEN 'low'
         ELSE 'ample' END AS tier,
    (SELECT median(beds_per_1000_seniors) FROM gold_ltc_gap) AS median_beds_per_1000
FROM gold_ltc_gap
ORDER BY beds_per_1000_seniors ASC NULLS LAST, county ASC NULLS LAST
