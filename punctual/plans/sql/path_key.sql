-- Expected rows (DuckDB SQL) for the path keys of realtime source files; tables are views named after the bronze tables.
SELECT source_file, CASE WHEN strpos(source_file, 'gtfs/') > 0 THEN substr(source_file, strpos(source_file, 'gtfs/')) ELSE source_file END AS path_key FROM (SELECT DISTINCT _source_file AS source_file FROM realtime)
