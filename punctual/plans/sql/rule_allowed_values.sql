-- Expected rows (DuckDB SQL) for the allowed location types; tables are views named after the bronze tables.
SELECT stop_id, location_type, TRY_CAST(trim(location_type) AS DOUBLE) IN (0, 1, 2, 3, 4, 5, 6, 7, 8) AS allowed FROM stops
