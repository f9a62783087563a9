-- Expected rows (DuckDB SQL) for the newest landed file per feed and file name; tables are views named after the bronze tables.
SELECT regexp_extract(path, 'gtfs/([^/]+)', 1) AS feed, regexp_extract(path, '([^/]*)$', 1) AS file_name, max(path) AS path
FROM (SELECT path FROM feed_files UNION ALL SELECT path FROM timetable_files) GROUP BY 1, 2
