-- Expected rows (DuckDB SQL) for the scheduled hours of arrival times; tables are views named after the bronze tables.
SELECT arrival_time, CAST(((floor((CASE WHEN regexp_matches(split_part(arrival_time, ':', 1), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 2), '^\s*[+-]?[0-9]+\s*$') AND regexp_matches(split_part(arrival_time, ':', 3), '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(split_part(arrival_time, ':', 1)) AS BIGINT) * 3600 + CAST(trim(split_part(arrival_time, ':', 2)) AS BIGINT) * 60 + CAST(trim(split_part(arrival_time, ':', 3)) AS BIGINT) END) / 3600) % 24) + 24) % 24 AS INTEGER) AS hour_of_day FROM (SELECT DISTINCT arrival_time FROM stop_times)
