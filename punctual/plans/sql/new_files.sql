-- Expected rows (DuckDB SQL) for the feed files not yet in bronze; tables are views named after the bronze tables.
WITH f AS (SELECT path, regexp_extract(path, 'gtfs/([^/]+)', 1) AS feed, CASE WHEN strpos(path, 'gtfs/') > 0 THEN substr(path, strpos(path, 'gtfs/')) ELSE path END AS k FROM feed_files),
seen AS (
  SELECT DISTINCT 'vehiclepos' AS feed, CASE WHEN strpos(_source_file, 'gtfs/') > 0 THEN substr(_source_file, strpos(_source_file, 'gtfs/')) ELSE _source_file END AS k FROM vehiclepos
  UNION SELECT DISTINCT 'realtime', CASE WHEN strpos(_source_file, 'gtfs/') > 0 THEN substr(_source_file, strpos(_source_file, 'gtfs/')) ELSE _source_file END FROM realtime
  UNION SELECT DISTINCT 'alerts', CASE WHEN strpos(_source_file, 'gtfs/') > 0 THEN substr(_source_file, strpos(_source_file, 'gtfs/')) ELSE _source_file END FROM alerts
)
SELECT path, feed FROM f WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.feed = f.feed AND seen.k = f.k)
