-- Expected rows (DuckDB SQL) for the trips and stops delivered per day and route; tables are views named after the bronze tables.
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
trips_kept AS (
  SELECT trip_id, route_id, CAST(try_strptime(CASE WHEN regexp_full_match(left(service_id, 8), '[0-9]{8}') THEN left(service_id, 8) END, '%Y%m%d') AS DATE) AS service_date FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _ingested_at DESC, _source_file DESC, route_id DESC NULLS LAST, service_id DESC NULLS LAST) AS _rn
    FROM trips
  ) WHERE _rn = 1
),
tr AS (
  SELECT * FROM trips_kept WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND service_date IS NOT NULL
),
upd AS (
  SELECT trip_id, u.stopId AS stop_id, u.scheduleRelationship AS relationship, u.arrival.time AS arrival_epoch FROM (
    SELECT trip_id, unnest(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","scheduleRelationship":"VARCHAR","arrival":{"time":"BIGINT"}}]'))) AS u
    FROM rt
  ) WHERE u.stopId IS NOT NULL
),
stops AS (
  SELECT s.trip_id, CASE WHEN NOT EXISTS (SELECT 1 FROM upd u WHERE u.trip_id = s.trip_id AND u.stop_id = s.stop_id) THEN 'unreported'
                         WHEN EXISTS (SELECT 1 FROM upd u WHERE u.trip_id = s.trip_id AND u.stop_id = s.stop_id AND u.relationship IS DISTINCT FROM 'SKIPPED') THEN 'served'
                         ELSE 'skipped' END AS state
  FROM st_kept s
)
SELECT t.service_date, t.route_id, count(DISTINCT t.trip_id) AS scheduled_trips,
       count(DISTINCT t.trip_id) FILTER (t.trip_id IN (SELECT trip_id FROM rt)) AS reported_trips,
       count(s.state) AS scheduled_stops,
       count(*) FILTER (s.state = 'served') AS served_stops,
       count(*) FILTER (s.state = 'skipped') AS skipped_stops,
       count(*) FILTER (s.state = 'unreported') AS unreported_stops
FROM tr t LEFT JOIN stops s ON s.trip_id = t.trip_id
GROUP BY ALL
