-- Expected rows (DuckDB SQL) for the landing file listing; tables are views named after the bronze tables.
SELECT path, CASE WHEN strpos(path, 'gtfs/') > 0 THEN regexp_extract(path, 'gtfs/([^/]+)', 1) END AS feed,
  CAST(try_strptime(nullif(regexp_extract(path, '(^|/)run_id=([0-9]{8}_[0-9]{6})(/|$)', 2), ''), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS run_id,
  CAST(try_strptime(nullif(regexp_extract(path, '(^|/)fetched_at=([0-9]{8}_[0-9]{6})(/|$)', 2), ''), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS fetched_at,
  regexp_extract(path, '([^/]*)$', 1) AS file_name, modificationTime AS modified
FROM (SELECT path, modificationTime FROM feed_files UNION ALL SELECT path, modificationTime FROM timetable_files)
