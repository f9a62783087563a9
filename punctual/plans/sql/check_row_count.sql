-- Expected rows (DuckDB SQL) for the bronze and cleaned stops counts; tables are views named after the bronze tables.
WITH s_kept AS (
  SELECT stop_id, stop_code, stop_name, stop_lat, stop_lon, location_type, parent_station, wheelchair_boarding, platform_code, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY _ingested_at DESC, _source_file DESC, stop_id DESC NULLS LAST, stop_code DESC NULLS LAST, stop_name DESC NULLS LAST, stop_lat DESC NULLS LAST, stop_lon DESC NULLS LAST, location_type DESC NULLS LAST, parent_station DESC NULLS LAST, wheelchair_boarding DESC NULLS LAST, platform_code DESC NULLS LAST) AS _rn
    FROM stops
  ) WHERE _rn = 1
),
s AS (
  SELECT * FROM s_kept
  WHERE stop_id IS NOT NULL
    AND stop_name IS NOT NULL
    AND stop_lat IS NOT NULL
    AND stop_lon IS NOT NULL
    AND TRY_CAST(trim(stop_lat) AS DOUBLE) BETWEEN -90.0 AND 90.0
    AND TRY_CAST(trim(stop_lon) AS DOUBLE) BETWEEN -180.0 AND 180.0
    AND TRY_CAST(trim(location_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)
    AND TRY_CAST(trim(wheelchair_boarding) AS DOUBLE) IN (0.0, 1.0, 2.0)
)
SELECT (SELECT count(*) FROM stops) AS bronze_rows, (SELECT count(*) FROM s) AS silver_rows, (SELECT count(*) FROM s) > 0 AS passed
