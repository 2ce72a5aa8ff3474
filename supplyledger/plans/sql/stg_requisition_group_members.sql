-- Current typed state of lmis.referencedata.requisition_group_members: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.requisitiongroupid'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.requisitiongroupid'))), ''))) AS requisition_group_id, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.facilityid'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.facilityid'))), ''))) AS facility_id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.requisition_group_members'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requisition_group_id, facility_id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(requisition_group_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND regexp_matches(facility_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    requisition_group_id,
    facility_id
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
