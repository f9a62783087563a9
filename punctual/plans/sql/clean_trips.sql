-- Expected rows (DuckDB SQL) for the cleaned trips: newest row per key passing every rule; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT route_id, service_id, trip_id, trip_headsign, direction_id, block_id, wheelchair_accessible, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _ingested_at DESC, _source_file DESC, route_id DESC NULLS LAST, service_id DESC NULLS LAST, trip_id DESC NULLS LAST, trip_headsign DESC NULLS LAST, direction_id DESC NULLS LAST, block_id DESC NULLS LAST, wheelchair_accessible DESC NULLS LAST) AS _rn
    FROM trips
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE route_id IS NOT NULL
    AND service_id IS NOT NULL
    AND trip_id IS NOT NULL
    AND TRY_CAST(trim(direction_id) AS DOUBLE) IN (0.0, 1.0)
    AND TRY_CAST(trim(wheelchair_accessible) AS DOUBLE) IN (0.0, 1.0, 2.0)
)
SELECT * FROM silver
