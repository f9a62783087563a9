-- Expected rows (DuckDB SQL) for observed against scheduled gaps between vehicles; tables are views named after the bronze tables.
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
planned AS (
  SELECT trip_id, stop_id, CAST((CASE WHEN regexp_matches(split_part(arrival_time, ':', 1), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 2), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 3), '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(split_part(arrival_time, ':', 1)) AS BIGINT) * 3600 + CAST(trim(split_part(arrival_time, ':', 2)) AS BIGINT) * 60 + CAST(trim(split_part(arrival_time, ':', 3)) AS BIGINT) END) AS INTEGER) AS t, TRY_CAST(trim(stop_sequence) AS INTEGER) AS nth,
    min(TRY_CAST(trim(stop_sequence) AS INTEGER)) OVER (PARTITION BY trip_id) AS first_nth
  FROM st_kept
),
arrivals AS (
  SELECT 'plan' AS kind, trip_id, stop_id, t, nth FROM planned WHERE nth IS DISTINCT FROM first_nth OR first_nth IS NULL
  UNION ALL
  SELECT DISTINCT 'seen', trip_id, stop_id, arrival_epoch, 0 FROM upd
),
gaps AS (
  SELECT a.kind, tr.service_date, tr.route_id, a.stop_id, a.trip_id,
    a.t - lag(a.t) OVER (PARTITION BY a.kind, tr.service_date, tr.route_id, a.stop_id ORDER BY a.t, a.trip_id, a.nth) AS gap,
    row_number() OVER (PARTITION BY a.kind, a.trip_id, a.stop_id ORDER BY a.t, a.nth) AS visit
  FROM arrivals a JOIN tr ON tr.trip_id = a.trip_id
  WHERE a.stop_id IS NOT NULL AND a.t IS NOT NULL
)
SELECT p.service_date, p.route_id, p.stop_id, count(*) AS gaps, avg(p.gap) AS mean_scheduled_gap_sec,
  avg(s.gap) AS mean_observed_gap_sec, stddev_pop(s.gap - p.gap) / nullif(avg(p.gap), 0) AS gap_variation
FROM gaps p JOIN gaps s ON s.trip_id = p.trip_id AND s.stop_id = p.stop_id AND s.visit = p.visit
WHERE p.kind = 'plan' AND s.kind = 'seen' AND p.gap IS NOT NULL AND s.gap IS NOT NULL
GROUP BY ALL
