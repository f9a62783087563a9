-- Expected rows (DuckDB SQL) for the surplus stop_times keys; tables are views named after the bronze tables.
SELECT 'trip_id,stop_sequence' AS key_columns, count(*) - (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_sequence FROM stop_times)) AS duplicates, count(*) - (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_sequence FROM stop_times)) = 0 AS passed FROM stop_times
