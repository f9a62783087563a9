-- Expected rows (DuckDB SQL) for the first five routes in a fixed order; tables are views named after the bronze tables.
SELECT * FROM routes ORDER BY route_id ASC NULLS FIRST, _ingested_at ASC NULLS FIRST, _source_file ASC NULLS FIRST, agency_id ASC NULLS FIRST, route_short_name ASC NULLS FIRST, route_long_name ASC NULLS FIRST, route_type ASC NULLS FIRST, route_color ASC NULLS FIRST LIMIT 5
