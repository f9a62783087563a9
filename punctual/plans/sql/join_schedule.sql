-- Expected rows (DuckDB SQL) for the stop updates with timetable rows; tables are views named after the bronze tables.
WITH rt_kept AS (
  SELECT entity_id, trip_id, route_id, vehicle_id, trip_timestamp, delay, stop_time_updates_json, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_timestamp DESC NULLS LAST, delay DESC NULLS LAST, stop_time_updates_json DESC NULLS LAST) AS _rn
    FROM realtime
  ) WHERE _rn = 1
),
rt AS (
  SELECT * FROM rt_kept
  WHERE entity_id IS NOT NULL
    AND trip_id IS NOT NULL
),
st_kept AS (
  SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type, shape_dist_traveled, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY _ingested_at DESC, _source_file DESC, trip_id DESC NULLS LAST, arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, stop_id DESC NULLS LAST, stop_sequence DESC NULLS LAST, pickup_type DESC NULLS LAST, drop_off_type DESC NULLS LAST, shape_dist_traveled DESC NULLS LAST) AS _rn
    FROM stop_times
  ) WHERE _rn = 1
),
st AS (
  SELECT * FROM st_kept
  WHERE trip_id IS NOT NULL
    AND stop_id IS NOT NULL
    AND stop_sequence IS NOT NULL
    AND arrival_time IS NOT NULL
    AND departure_time IS NOT NULL
    AND TRY_CAST(trim(pickup_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0)
    AND TRY_CAST(trim(drop_off_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0)
),
upd AS (
SELECT entity_id, trip_id, u.stopId AS stop_id, u.arrival.delay AS actual_delay_seconds FROM (
  SELECT *, unnest(coalesce(nullif(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"delay":"INTEGER"}}]')), []), [NULL])) AS u
  FROM rt
)
)
SELECT u.entity_id, u.trip_id, u.stop_id, u.actual_delay_seconds, st.stop_sequence, st.arrival_time AS scheduled_arrival_time
FROM upd u LEFT JOIN st ON u.trip_id = st.trip_id AND u.stop_id = st.stop_id
