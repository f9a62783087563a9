-- Expected rows (DuckDB SQL) for the cleaned alerts: newest row per key passing every rule; tables are views named after the bronze tables.
WITH silver_kept AS (
  SELECT entity_id, cause, effect, header_text, description_text, informed_entities_json, _ingested_at, _source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY _ingested_at DESC, _source_file DESC, entity_id DESC NULLS LAST, cause DESC NULLS LAST, effect DESC NULLS LAST, header_text DESC NULLS LAST, description_text DESC NULLS LAST, informed_entities_json DESC NULLS LAST) AS _rn
    FROM alerts
  ) WHERE _rn = 1
),
silver AS (
  SELECT * FROM silver_kept
  WHERE entity_id IS NOT NULL
    AND cause IS NOT NULL
    AND effect IS NOT NULL
    AND CAST(cause AS DOUBLE) IN (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0)
    AND CAST(effect AS DOUBLE) IN (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0)
)
SELECT * FROM silver
