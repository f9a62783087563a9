-- Expected rows (DuckDB SQL) for the latitude range rule; tables are views named after the bronze tables.
SELECT stop_id, stop_lat, TRY_CAST(trim(stop_lat) AS DOUBLE) BETWEEN -90 AND 90 AS in_range FROM stops
