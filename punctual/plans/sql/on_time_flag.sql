-- Expected rows (DuckDB SQL) for the on-time flag of every bronze stop update; tables are views named after the bronze tables.
SELECT entity_id, stop_id, actual_delay_seconds, actual_delay_seconds BETWEEN -300 AND 300 AS on_time FROM (
SELECT entity_id, u.stopId AS stop_id, u.arrival.delay AS actual_delay_seconds FROM (
  SELECT *, unnest(coalesce(nullif(try(json_transform(stop_time_updates_json, '[{"stopId":"VARCHAR","arrival":{"delay":"INTEGER"}}]')), []), [NULL])) AS u
  FROM realtime
)
)
