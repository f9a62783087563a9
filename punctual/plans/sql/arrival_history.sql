-- Expected rows (DuckDB SQL) for the final arrival of every stop visit; tables are views named after the bronze tables.
WITH st_kept AS (
  SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, pickup_type, drop_off_type, shape_dist_traveled, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY _ingested_at DESC, _source_file DESC, trip_id DESC NULLS LAST, arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, stop_id DESC NULLS LAST, stop_sequence DESC NULLS LAST, pickup_type DESC NULLS LAST, drop_off_type DESC NULLS LAST, shape_dist_traveled DESC NULLS LAST) AS _rn
    FROM stop_times
  ) WHERE _rn = 1
),
clocks AS (
  SELECT trip_id, stop_id, clock FROM (SELECT trip_id, stop_id, (CASE WHEN regexp_matches(split_part(arrival_time, ':', 1), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 2), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 3), '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(split_part(arrival_time, ':', 1)) AS BIGINT) * 3600 + CAST(trim(split_part(arrival_time, ':', 2)) AS BIGINT) * 60 + CAST(trim(split_part(arrival_time, ':', 3)) AS BIGINT) END) AS clock FROM st_kept) WHERE clock IS NOT NULL
),
upd AS (
  SELECT trip_id, route_id, vehicle_id, trip_timestamp, u.stopId AS stop_id, u.arrival.time AS arrived_at, u.arrival.time - u.arrival.delay AS scheduled_at FROM (
    SELECT *, unnest(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"time":"BIGINT","delay":"BIGINT"}}]'))) AS u
    FROM realtime
  ) WHERE u.stopId IS NOT NULL AND u.arrival.time IS NOT NULL AND u.arrival.delay IS NOT NULL
),
visits AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id, scheduled_at ORDER BY trip_timestamp DESC NULLS LAST, arrived_at DESC, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST) AS _rn
    FROM upd
  ) WHERE _rn = 1 AND arrived_at <= trip_timestamp
),
-- The day before, the same day and those around it are all that can be nearest for clocks of up to three days.
days AS (
  SELECT v.trip_id, v.stop_id, v.scheduled_at, arg_min(day, (abs(v.scheduled_at - day * 86400 - c.clock), day)) AS day
  FROM visits v JOIN clocks c USING (trip_id, stop_id), LATERAL (SELECT v.scheduled_at // 86400 + i AS day FROM range(-4, 3) t(i)) d
  GROUP BY ALL
)
SELECT CAST(DATE '1970-01-01' + CAST(coalesce(d.day, v.scheduled_at // 86400) AS INTEGER) AS DATE) AS operating_day,
       v.trip_id, v.route_id, v.stop_id, v.vehicle_id, v.scheduled_at, v.arrived_at,
       CAST(v.arrived_at - v.scheduled_at AS INTEGER) AS delay_seconds, abs(v.arrived_at - v.scheduled_at) <= 300 AS on_time
FROM visits v LEFT JOIN days d ON d.trip_id = v.trip_id AND d.stop_id = v.stop_id AND d.scheduled_at = v.scheduled_at
