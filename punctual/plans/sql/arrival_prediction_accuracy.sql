-- Expected rows (DuckDB SQL) for the error of arrival predictions; tables are views named after the bronze tables.
WITH entries AS (
  SELECT DISTINCT route_id, trip_id, trip_timestamp, u.stopId AS stop_id, u.arrival.time AS t, u.arrival.delay AS delay FROM (
    SELECT *, unnest(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"time":"BIGINT","delay":"INTEGER"}}]'))) AS u
    FROM realtime
  ) WHERE u.stopId IS NOT NULL AND u.arrival.time IS NOT NULL AND u.arrival.delay IS NOT NULL
),
visits AS (
  SELECT *, first_value(t) OVER w AS actual, first_value(trip_timestamp) OVER w AS last_report
  FROM entries
  WINDOW w AS (PARTITION BY trip_id, stop_id, t - delay ORDER BY trip_timestamp DESC NULLS LAST, t DESC)
)
SELECT route_id, CAST(5 * floor((actual - trip_timestamp) / 300) AS BIGINT) AS minutes_ahead, count(*) AS predictions,
  avg(t - actual) AS mean_error_sec, avg(abs(t - actual)) AS mean_abs_error_sec,
  avg(CAST((abs(delay) <= 300) = (abs(actual - (t - delay)) <= 300) AS INTEGER)) AS same_flag_share
FROM visits
WHERE actual <= last_report AND trip_timestamp < actual
GROUP BY ALL
