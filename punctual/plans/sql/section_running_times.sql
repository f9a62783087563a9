-- Expected rows (DuckDB SQL) for running times between neighbouring stops; tables are views named after the bronze tables.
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
calls AS (
  SELECT route_id, trip_timestamp, try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"time":"BIGINT","delay":"BIGINT"},"departure":{"time":"BIGINT","delay":"BIGINT"}}]')) AS l FROM silver
),
pairs AS (
  SELECT route_id, trip_timestamp, l[i] AS a, l[i + 1] AS b FROM (SELECT *, unnest(range(1, len(l))) AS i FROM calls)
),
runs AS (
  SELECT route_id, a.stopId AS from_stop_id, b.stopId AS to_stop_id, b.arrival.time - a.departure.time AS observed,
         (b.arrival.time - b.arrival.delay) - (a.departure.time - a.departure.delay) AS scheduled
  FROM pairs
  WHERE a.stopId IS NOT NULL AND b.stopId IS NOT NULL AND a.departure.time IS NOT NULL AND a.departure.delay IS NOT NULL
    AND b.arrival.delay IS NOT NULL AND b.arrival.time <= trip_timestamp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, from_stop_id, to_stop_id ORDER BY observed) AS place,
         count(*) OVER (PARTITION BY route_id, from_stop_id, to_stop_id) AS n
  FROM runs
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS runs, avg(scheduled) AS mean_scheduled_sec, avg(observed) AS mean_observed_sec,
       min(observed) FILTER (10 * place >= 9 * n) AS p90_observed_sec, avg(observed - scheduled) AS mean_loss_sec
FROM ranked
GROUP BY ALL
