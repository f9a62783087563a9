-- Expected rows (DuckDB SQL) for the stop updates of every bronze trip update; tables are views named after the bronze tables.
SELECT entity_id, trip_id, _ingested_at, u.stopId AS stop_id, u.arrival.delay AS actual_delay_seconds FROM (
  SELECT *, unnest(coalesce(nullif(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"delay":"INTEGER"}}]')), []), [NULL])) AS u
  FROM realtime
)
