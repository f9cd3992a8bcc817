-- Census total population text read as integers.
SELECT area_label AS label, CAST(coalesce(nullif(replace(total, ',', ''), ''), '0') AS BIGINT) AS total_population FROM census_ages
