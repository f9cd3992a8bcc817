-- Exact median of county bed density.
SELECT count(beds_per_1000_seniors) AS n, median(beds_per_1000_seniors) AS median_beds_per_1000 FROM gold_ltc_gap
