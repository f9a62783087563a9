-- Expected rows (DuckDB SQL) for the row counts of the bronze tables; tables are views named after the bronze tables.
SELECT 'stops' AS table_name, count(*) AS row_count FROM stops
UNION ALL
SELECT 'routes' AS table_name, count(*) AS row_count FROM routes
UNION ALL
SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL
SELECT 'stop_times' AS table_name, count(*) AS row_count FROM stop_times
UNION ALL
SELECT 'vehiclepos' AS table_name, count(*) AS row_count FROM vehiclepos
UNION ALL
SELECT 'realtime' AS table_name, count(*) AS row_count FROM realtime
UNION ALL
SELECT 'alerts' AS table_name, count(*) AS row_count FROM alerts
