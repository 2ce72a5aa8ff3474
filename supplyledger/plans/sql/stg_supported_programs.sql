-- Current typed state of lmis.referencedata.supported_programs: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.facilityid'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.facilityid'))), ''))) AS facility_id, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.programid'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.programid'))), ''))) AS program_id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.supported_programs'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, program_id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(facility_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') AND regexp_matches(program_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    facility_id,
    program_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.active'))) AS BOOLEAN), false) AS BOOLEAN) AS active,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.locallyfulfilled'))) AS BOOLEAN), false) AS BOOLEAN) AS locally_fulfilled
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
