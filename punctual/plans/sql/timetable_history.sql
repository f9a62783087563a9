-- Expected rows (DuckDB SQL) for the versions of each scheduled stop; tables are views named after the bronze tables.
WITH loads AS (
  SELECT *, row(trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type, shape_dist_traveled) AS content FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence, _ingested_at ORDER BY _source_file DESC NULLS LAST, trip_id DESC NULLS LAST, arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, stop_id DESC NULLS LAST, stop_sequence DESC NULLS LAST, pickup_type DESC NULLS LAST, drop_off_type DESC NULLS LAST, shape_dist_traveled DESC NULLS LAST) AS _rn
    FROM stop_times
  ) WHERE _rn = 1
),
versions AS (
  SELECT * FROM (
    SELECT *, lag(content) OVER w AS earlier, row_number() OVER w AS nth
    FROM loads WINDOW w AS (PARTITION BY trip_id, stop_sequence ORDER BY _ingested_at)
  ) WHERE nth = 1 OR content IS DISTINCT FROM earlier
)
SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type, shape_dist_traveled, _ingested_at AS valid_from,
  lead(_ingested_at) OVER (PARTITION BY trip_id, stop_sequence ORDER BY _ingested_at) AS valid_to
FROM versions
