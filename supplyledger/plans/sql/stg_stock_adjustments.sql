-- Current typed state of lmis.requisition.stock_adjustments: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.requisition.stock_adjustments'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.requisitionlineitemid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.requisitionlineitemid')))) END AS VARCHAR) AS requisition_line_item_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.reasonid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.reasonid')))) END AS VARCHAR) AS reason_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.quantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.quantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.quantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.quantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS quantity,
    ts_ms AS _cdc_ts_ms,
    make_timestamp(ts_ms * 1000) AS _cdc_ts,
    op AS _cdc_op
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
