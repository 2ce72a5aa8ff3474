-- Current typed state of lmis.requisition.stock_adjustment_reasons: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.reasonid'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.reasonid'))), ''))) AS reason_id
  FROM change_log
  WHERE _topic = 'lmis.requisition.stock_adjustment_reasons'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reason_id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(reason_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    reason_id,
    CAST(coalesce(TRY(json_extract_string(after, '$.name')), '') AS VARCHAR) AS name,
    CAST(coalesce(TRY(json_extract_string(after, '$.reasontype')), '') AS VARCHAR) AS reason_type,
    CAST(coalesce(TRY(json_extract_string(after, '$.reasoncategory')), '') AS VARCHAR) AS reason_category,
    ts_ms AS _cdc_ts_ms,
    make_timestamp(ts_ms * 1000) AS _cdc_ts,
    op AS _cdc_op
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
