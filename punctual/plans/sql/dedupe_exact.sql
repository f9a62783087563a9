-- Expected rows (DuckDB SQL) for the distinct bronze trips rows; tables are views named after the bronze tables.
SELECT DISTINCT * FROM trips
