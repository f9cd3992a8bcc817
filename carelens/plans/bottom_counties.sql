-- The five counties with the fewest beds per 1,000 seniors.
SELECT county, beds_per_1000_seniors, senior_population_65plus
FROM gold_ltc_gap
ORDER BY beds_per_1000_seniors ASC NULLS LAST, county ASC NULLS LAST
LIMIT 5
