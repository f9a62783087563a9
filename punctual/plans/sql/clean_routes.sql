-- Expected rows (DuckDB SQL) for the cleaned routes: newest row per key passing every rule; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT route_id, agency_id, route_short_name, route_long_name, route_type, route_color, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY _ingested_at DESC, _source_file DESC, route_id DESC NULLS LAST, agency_id DESC NULLS LAST, route_short_name DESC NULLS LAST, route_long_name DESC NULLS LAST, route_type DESC NULLS LAST, route_color DESC NULLS LAST) AS _rn
    FROM routes
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE route_id IS NOT NULL
    AND route_type IS NOT NULL
    AND TRY_CAST(trim(route_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)
)
SELECT * FROM silver
