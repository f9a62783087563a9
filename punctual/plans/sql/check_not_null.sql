-- Expected rows (DuckDB SQL) for the null counts of stop columns; tables are views named after the bronze tables.
SELECT 'stop_id' AS column_name, count(*) FILTER (WHERE stop_id IS NULL) AS null_count, count(*) FILTER (WHERE stop_id IS NULL) = 0 AS passed FROM stops
UNION ALL
SELECT 'stop_name' AS column_name, count(*) FILTER (WHERE stop_name IS NULL) AS null_count, count(*) FILTER (WHERE stop_name IS NULL) = 0 AS passed FROM stops
UNION ALL
SELECT 'stop_lat' AS column_name, count(*) FILTER (WHERE stop_lat IS NULL) AS null_count, count(*) FILTER (WHERE stop_lat IS NULL) = 0 AS passed FROM stops
UNION ALL
SELECT 'stop_lon' AS column_name, count(*) FILTER (WHERE stop_lon IS NULL) AS null_count, count(*) FILTER (WHERE stop_lon IS NULL) = 0 AS passed FROM stops
