-- Expected rows (DuckDB SQL) for the usable feature rows; tables are views named after the bronze tables.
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
),
upd AS (
SELECT service_date, trip_id, route_id, vehicle_id, u.stopId AS stop_id, u.arrival.delay AS actual_delay_seconds FROM (
  SELECT *, unnest(coalesce(nullif(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"delay":"INTEGER"}}]')), []), [NULL])) AS u
  FROM (SELECT *, CAST(timezone('UTC', _ingested_at) AS DATE) AS service_date FROM rt)
)
),
fact AS (
  SELECT u.service_date, u.trip_id, u.route_id, ro.route_short_name, u.stop_id, st.stop_sequence,
    st.arrival_time AS scheduled_arrival_time, u.actual_delay_seconds,
    u.actual_delay_seconds BETWEEN -300 AND 300 AS on_time, u.vehicle_id
  FROM upd u
  LEFT JOIN st ON u.trip_id = st.trip_id AND u.stop_id = st.stop_id
  LEFT JOIN ro ON u.route_id = ro.route_id
),
feat0 AS (
  SELECT *, (CASE WHEN regexp_matches(split_part(scheduled_arrival_time, ':', 1), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(scheduled_arrival_time, ':', 2), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(scheduled_arrival_time, ':', 3), '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(split_part(scheduled_arrival_time, ':', 1)) AS BIGINT) * 3600 + CAST(trim(split_part(scheduled_arrival_time, ':', 2)) AS BIGINT) * 60 + CAST(trim(split_part(scheduled_arrival_time, ':', 3)) AS BIGINT) END) AS secs FROM fact
),
feat1 AS (
  SELECT *, CAST(epoch(CAST(service_date AS TIMESTAMP)) AS BIGINT) + secs AS event_epoch,
    CAST(floor(secs / 3600) AS BIGINT) % 24 AS hour_of_day, dayofweek(service_date) + 1 AS day_of_week FROM feat0
),
feat AS (
  SELECT trip_id, route_id, stop_id, stop_sequence, service_date, scheduled_arrival_time, event_epoch,
    CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(day_of_week AS INTEGER) AS day_of_week,
    CASE WHEN event_epoch IS NOT NULL THEN avg(actual_delay_seconds) OVER w END AS route_avg_delay_recent,
    CASE WHEN event_epoch IS NOT NULL THEN avg(CAST(on_time AS DOUBLE)) OVER w END AS route_pct_on_time_recent,
    actual_delay_seconds, on_time
  FROM feat1
  WINDOW w AS (PARTITION BY route_id ORDER BY event_epoch RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM feat WHERE hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND route_avg_delay_recent IS NOT NULL AND route_pct_on_time_recent IS NOT NULL AND actual_delay_seconds IS NOT NULL AND on_time IS NOT NULL
