-- Expected rows (DuckDB SQL) for the stop rule labels; tables are views named after the bronze tables.
SELECT stop_id, _source_file, list_filter([CASE WHEN NOT (stop_id IS NOT NULL) THEN 'not_null:stop_id' END, CASE WHEN NOT (stop_name IS NOT NULL) THEN 'not_null:stop_name' END, CASE WHEN NOT (stop_lat IS NOT NULL) THEN 'not_null:stop_lat' END, CASE WHEN NOT (stop_lon IS NOT NULL) THEN 'not_null:stop_lon' END, CASE WHEN NOT (TRY_CAST(trim(stop_lat) AS DOUBLE) BETWEEN -90.0 AND 90.0) THEN 'range:stop_lat' END, CASE WHEN NOT (TRY_CAST(trim(stop_lon) AS DOUBLE) BETWEEN -180.0 AND 180.0) THEN 'range:stop_lon' END, CASE WHEN NOT (TRY_CAST(trim(location_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)) THEN 'allowed_values:location_type' END, CASE WHEN NOT (TRY_CAST(trim(wheelchair_boarding) AS DOUBLE) IN (0.0, 1.0, 2.0)) THEN 'allowed_values:wheelchair_boarding' END], lambda x: x IS NOT NULL) AS failed_rules,
  CASE WHEN coalesce(NOT (stop_id IS NOT NULL), false) OR coalesce(NOT (stop_name IS NOT NULL), false) OR coalesce(NOT (stop_lat IS NOT NULL), false) OR coalesce(NOT (stop_lon IS NOT NULL), false) OR coalesce(NOT (TRY_CAST(trim(stop_lat) AS DOUBLE) BETWEEN -90.0 AND 90.0), false) OR coalesce(NOT (TRY_CAST(trim(stop_lon) AS DOUBLE) BETWEEN -180.0 AND 180.0), false) OR coalesce(NOT (TRY_CAST(trim(location_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)), false) OR coalesce(NOT (TRY_CAST(trim(wheelchair_boarding) AS DOUBLE) IN (0.0, 1.0, 2.0)), false) THEN 'invalid'
       WHEN (stop_id IS NOT NULL) IS NULL OR (stop_name IS NOT NULL) IS NULL OR (stop_lat IS NOT NULL) IS NULL OR (stop_lon IS NOT NULL) IS NULL OR (TRY_CAST(trim(stop_lat) AS DOUBLE) BETWEEN -90.0 AND 90.0) IS NULL OR (TRY_CAST(trim(stop_lon) AS DOUBLE) BETWEEN -180.0 AND 180.0) IS NULL OR (TRY_CAST(trim(location_type) AS DOUBLE) IN (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)) IS NULL OR (TRY_CAST(trim(wheelchair_boarding) AS DOUBLE) IN (0.0, 1.0, 2.0)) IS NULL THEN 'undecided' ELSE 'valid' END AS status
FROM stops
