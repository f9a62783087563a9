-- Expected rows (DuckDB SQL) for the stop not-null rule; tables are views named after the bronze tables.
SELECT stop_id, _source_file, stop_id IS NOT NULL AND stop_name IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL AS passes FROM stops
