-- Expected rows (DuckDB SQL) for the newest stop_times row per trip and stop sequence; tables are views named after the bronze tables.
WITH kept AS (
  SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type, shape_dist_traveled, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY _ingested_at DESC, _source_file DESC, trip_id DESC NULLS LAST, arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, stop_id DESC NULLS LAST, stop_sequence DESC NULLS LAST, pickup_type DESC NULLS LAST, drop_off_type DESC NULLS LAST, shape_dist_traveled DESC NULLS LAST) AS _rn
    FROM stop_times
  ) WHERE _rn = 1
)
SELECT * FROM kept
