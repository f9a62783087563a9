-- Expected rows (DuckDB SQL) for the bronze routes as stored; tables are views named after the bronze tables.
SELECT * FROM routes
