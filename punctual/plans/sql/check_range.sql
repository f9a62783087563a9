-- Expected rows (DuckDB SQL) for the bearings out of range; tables are views named after the bronze tables.
SELECT 'bearing' AS column_name, count(*) FILTER (WHERE NOT (bearing BETWEEN 0 AND 360)) AS failures, count(*) FILTER (WHERE NOT (bearing BETWEEN 0 AND 360)) = 0 AS passed FROM vehiclepos
