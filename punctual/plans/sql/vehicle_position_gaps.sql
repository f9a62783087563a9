-- Expected rows (DuckDB SQL) for the vehicle snapshots whose position timestamp did not advance; tables are views named after the bronze tables.
WITH snaps AS (
  SELECT vehicle_id, _source_file, timezone('UTC', strptime(regexp_extract(_source_file, '/fetched_at=([0-9]{8}_[0-9]{6})/', 1), '%Y%m%d_%H%M%S')) AS snapshot_at, max(vehicle_timestamp) AS vehicle_timestamp
  FROM vehiclepos WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL
  GROUP BY 1, 2
),
linked AS (
  SELECT *,
    lag(_source_file) OVER w AS previous_file,
    lag(vehicle_timestamp) OVER w AS previous_vehicle_timestamp
  FROM snaps
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY snapshot_at, _source_file)
)
SELECT vehicle_id, _source_file AS snapshot_file, snapshot_at, vehicle_timestamp, previous_file,
  previous_vehicle_timestamp, epoch(snapshot_at)::BIGINT - vehicle_timestamp AS position_age_sec
FROM linked WHERE vehicle_timestamp <= previous_vehicle_timestamp
