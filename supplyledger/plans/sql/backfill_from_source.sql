-- Requisition ids and statuses after appending the live source rows as snapshot reads committed at
-- 2026-06-26 00:00 UTC (ts_ms 1782432000000) and ingested now: per key the newer of snapshot and change wins.
WITH events AS (
  SELECT op, ts_ms, _ingested_at, before, after, source
  FROM change_log
  WHERE _topic = 'lmis.requisition.requisitions'
  UNION ALL
  SELECT 'r', CAST(1782432000000 AS BIGINT), CAST(now() AS TIMESTAMPTZ), '', row_json, NULL
  FROM source_rows
  WHERE source_table = 'requisition.requisitions'
), keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT id, CAST(coalesce(TRY(json_extract_string(after, '$.status')), '') AS VARCHAR) AS status
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
