-- Expected rows (DuckDB SQL) for the cleaned vehiclepos: newest row per key passing every rule; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT entity_id, trip_id, route_id, vehicle_id, vehicle_label, latitude, longitude, bearing, speed, current_stop_sequence, stop_id, vehicle_timestamp, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, vehicle_timestamp ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, vehicle_label DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, bearing DESC NULLS LAST, speed DESC NULLS LAST, current_stop_sequence DESC NULLS LAST, stop_id DESC NULLS LAST, vehicle_timestamp DESC NULLS LAST) AS _rn
    FROM vehiclepos
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE entity_id IS NOT NULL
    AND trip_id IS NOT NULL
    AND vehicle_timestamp IS NOT NULL
    AND CAST(latitude AS DOUBLE) BETWEEN -90.0 AND 90.0
    AND CAST(longitude AS DOUBLE) BETWEEN -180.0 AND 180.0
    AND CAST(bearing AS DOUBLE) BETWEEN 0.0 AND 360.0
)
SELECT * FROM silver
