-- Current typed state of lmis.referencedata.requisition_group_program_schedules: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.requisition_group_program_schedules'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.requisitiongroupid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.requisitiongroupid')))) END AS VARCHAR) AS requisition_group_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.programid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.programid')))) END AS VARCHAR) AS program_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.processingscheduleid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.processingscheduleid')))) END AS VARCHAR) AS processing_schedule_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.directdelivery'))) AS BOOLEAN), false) AS BOOLEAN) AS direct_delivery
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
