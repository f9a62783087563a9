-- Expected rows (DuckDB SQL) for the alerts seen per day and informed route; tables are views named after the bronze tables.
WITH ro_kept AS (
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
valid AS (
  SELECT * FROM alerts
  WHERE entity_id IS NOT NULL
    AND cause IS NOT NULL
    AND effect IS NOT NULL
    AND CAST(cause AS DOUBLE) IN (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0)
    AND CAST(effect AS DOUBLE) IN (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0)
),
named AS (
  SELECT entity_id, _source_file, timezone('UTC', strptime(regexp_extract(_source_file, '/fetched_at=([0-9]{8}_[0-9]{6})/', 1), '%Y%m%d_%H%M%S')) AS fetched_at, e.routeId AS route_id FROM (
    SELECT *, unnest(try(json_transform(informed_entities_json, '[{"routeId":"VARCHAR"}]'))) AS e FROM valid
  )
),
per_day AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS service_date, route_id,
    count(DISTINCT entity_id) AS alerts, count(DISTINCT _source_file) AS snapshots,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM named WHERE route_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.service_date, p.route_id, ro.route_short_name, p.alerts, p.snapshots, p.first_seen, p.last_seen
FROM per_day p LEFT JOIN ro ON p.route_id = ro.route_id
