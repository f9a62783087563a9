-- Expected rows (DuckDB SQL) for the cleaned realtime: newest row per key passing every rule; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT entity_id, trip_id, route_id, vehicle_id, trip_timestamp, delay, stop_time_updates_json, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_timestamp DESC NULLS LAST, delay DESC NULLS LAST, stop_time_updates_json DESC NULLS LAST) AS _rn
    FROM realtime
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE entity_id IS NOT NULL
    AND trip_id IS NOT NULL
)
SELECT * FROM silver
