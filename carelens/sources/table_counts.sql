-- Row and column count of each raw table.
SELECT 'health_readings' AS table_name, count(*) AS row_count, 9 AS column_count FROM health_readings
UNION ALL SELECT 'care_facilities', count(*), 9 FROM care_facilities
UNION ALL SELECT 'census_ages', count(*), 103 FROM census_ages
