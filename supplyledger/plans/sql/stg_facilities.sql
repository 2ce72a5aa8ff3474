-- Current typed state of lmis.referencedata.facilities: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.facilities'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(coalesce(TRY(json_extract_string(after, '$.code')), '') AS VARCHAR) AS code,
    CAST(coalesce(TRY(json_extract_string(after, '$.name')), '') AS VARCHAR) AS name,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.active'))) AS BOOLEAN), false) AS BOOLEAN) AS active,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.enabled'))) AS BOOLEAN), false) AS BOOLEAN) AS enabled,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.lmisaccessible'))) AS BOOLEAN), false) AS BOOLEAN) AS lmis_accessible,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.geographiczoneid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.geographiczoneid')))) END AS VARCHAR) AS geographic_zone_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.typeid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.typeid')))) END AS VARCHAR) AS type_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.operatedbyid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.operatedbyid')))) END AS VARCHAR) AS operated_by_id
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
