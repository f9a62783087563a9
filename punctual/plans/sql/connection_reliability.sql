-- Expected rows (DuckDB SQL) for planned changes between trains; tables are views named after the bronze tables.
WITH newest_stops AS (
  SELECT stop_id, parent_station FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY _ingested_at DESC, _source_file DESC, stop_code DESC NULLS LAST, stop_name DESC NULLS LAST, stop_lat DESC NULLS LAST, stop_lon DESC NULLS LAST, location_type DESC NULLS LAST, parent_station DESC NULLS LAST) AS _rn
    FROM stops WHERE stop_id IS NOT NULL
  ) WHERE _rn = 1
),
upd AS (
  SELECT trip_id, route_id, vehicle_id, trip_timestamp, u FROM (
    SELECT *, unnest(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"time":"BIGINT","delay":"BIGINT"},"departure":{"time":"BIGINT","delay":"BIGINT"}}]'))) AS u
    FROM realtime
  ) WHERE u.stopId IS NOT NULL
),
events AS (
  SELECT 'arrival' AS event, trip_id, route_id, vehicle_id, trip_timestamp, u.stopId AS stop_id, u.arrival.time AS happened, u.arrival.time - u.arrival.delay AS due FROM upd
  UNION ALL
  SELECT 'departure', trip_id, route_id, vehicle_id, trip_timestamp, u.stopId, u.departure.time, u.departure.time - u.departure.delay FROM upd
),
calls AS (
  SELECT event, coalesce(s.parent_station, e.stop_id) AS station_id, route_id, trip_id, e.stop_id, due, CASE WHEN happened <= trip_timestamp THEN happened END AS actual FROM (
    SELECT *, row_number() OVER (PARTITION BY event, trip_id, stop_id, due ORDER BY trip_timestamp DESC NULLS LAST, happened DESC, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST) AS _rn
    FROM events WHERE due IS NOT NULL
  ) e LEFT JOIN newest_stops s ON s.stop_id = e.stop_id WHERE _rn = 1
),
connections AS (
  SELECT a.station_id, a.route_id AS from_route_id, d.route_id AS to_route_id, a.actual AS arrived, d.actual AS departed, d.due - a.due AS planned,
         row_number() OVER (PARTITION BY a.trip_id, a.stop_id, a.due, d.route_id ORDER BY d.due, d.trip_id, d.stop_id) AS _rn
  FROM calls a JOIN calls d ON a.event = 'arrival' AND d.event = 'departure' AND a.station_id = d.station_id AND a.route_id != d.route_id AND d.due BETWEEN a.due + 120 AND a.due + 900
)
SELECT station_id, from_route_id, to_route_id, count(*) AS connections, count(*) FILTER (departed - arrived >= 120) AS kept,
       count(*) FILTER (departed - arrived >= 120) / count(*) AS kept_share, avg(planned) AS mean_planned_sec
FROM connections WHERE _rn = 1 AND arrived IS NOT NULL AND departed IS NOT NULL
GROUP BY ALL
