-- Expected rows (DuckDB SQL) for the trip updates with route short names; tables are views named after the bronze tables.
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
ro_kept AS (
  SELECT route_id, agency_id, route_short_name, route_long_name, route_type, route_color, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY _ingested_at DESC, _source_file DESC, route_id DESC NULLS LAST, agency_id DESC NULLS LAST, route_short_name DESC NULLS LAST, route_long_name DESC NULLS LAST, route_type DESC NULLS LAST, route_color DESC NULLS LAST) AS _rn
    FROM routes
  ) WHERE _rn = 1
),
ro AS (
  SELECT * FROM ro_kept
  WHERE route_id IS NOT NULL
    AND route_type IS NOT NULL
    AND TRY_CAST(trim(route_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
)
SELECT rt.entity_id, rt.route_id, ro.route_short_name FROM rt LEFT JOIN ro ON rt.route_id = ro.route_id
