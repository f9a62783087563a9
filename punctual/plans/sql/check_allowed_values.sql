-- Expected rows (DuckDB SQL) for the pickup types outside their codes; tables are views named after the bronze tables.
SELECT 'pickup_type' AS column_name, count(*) FILTER (WHERE NOT (TRY_CAST(trim(pickup_type) AS DOUBLE) IN (0, 1, 2, 3))) AS failures, count(*) FILTER (WHERE NOT (TRY_CAST(trim(pickup_type) AS DOUBLE) IN (0, 1, 2, 3))) = 0 AS passed FROM stop_times
