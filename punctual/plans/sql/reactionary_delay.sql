-- Expected rows (DuckDB SQL) for lateness carried from one trip into the next; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT entity_id, trip_id, route_id, vehicle_id, trip_timestamp, delay, stop_time_updates_json, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_timestamp DESC NULLS LAST, delay DESC NULLS LAST, stop_time_updates_json DESC NULLS LAST) AS _rn
    FROM realtime
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE entity_id IS NOT NULL
    AND trip_id IS NOT NULL
),
trips_kept AS (
  SELECT route_id, service_id, trip_id, trip_headsign, direction_id, block_id, wheelchair_accessible, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _ingested_at DESC, _source_file DESC, route_id DESC NULLS LAST, service_id DESC NULLS LAST, trip_id DESC NULLS LAST, trip_headsign DESC NULLS LAST, direction_id DESC NULLS LAST, block_id DESC NULLS LAST, wheelchair_accessible DESC NULLS LAST) AS _rn
    FROM trips
  ) WHERE _rn = 1
),
newest AS (
  SELECT trip_id, try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"time":"BIGINT","delay":"BIGINT"},"departure":{"time":"BIGINT","delay":"BIGINT"}}]')) AS l FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, trip_timestamp DESC NULLS LAST, delay DESC NULLS LAST, stop_time_updates_json DESC NULLS LAST) AS _rn
    FROM silver
  ) WHERE _rn = 1
),
calls AS (
  SELECT trip_id, i, l[i] AS c FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM newest)
),
ends AS (
  SELECT trip_id,
         arg_min(c.departure, i) FILTER (c.departure.time IS NOT NULL AND c.departure.delay IS NOT NULL) AS first,
         arg_max(c.arrival, i) FILTER (c.arrival.time IS NOT NULL AND c.arrival.delay IS NOT NULL) AS last
  FROM calls GROUP BY trip_id
),
timed AS (
  SELECT t.route_id, t.trip_id, t.service_id, t.block_id, first.time - first.delay AS starts, first.delay AS delay_out,
         last.time - last.delay AS ends, last.delay AS delay_end
  FROM trips_kept t JOIN ends USING (trip_id)
  WHERE t.route_id IS NOT NULL AND t.service_id IS NOT NULL AND t.block_id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL
),
handed AS (
  SELECT *, lag(ends) OVER w AS ended, lag(delay_end) OVER w AS delay_in FROM timed
  WINDOW w AS (PARTITION BY service_id, block_id ORDER BY starts, trip_id)
)
SELECT route_id, count(*) AS handovers, avg(starts - ended) AS mean_turnaround_sec, avg(delay_in) AS mean_delay_in_sec,
       avg(delay_out) AS mean_delay_out_sec, count(*) FILTER (delay_in > 300 AND delay_out > 300) AS inherited_late,
       count(*) FILTER (delay_in <= 300 AND delay_out > 300) AS new_late
FROM handed WHERE starts >= ended
GROUP BY ALL
