-- Current typed state of lmis.referencedata.geographic_zones: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.geographic_zones'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(coalesce(TRY(json_extract_string(after, '$.code')), '') AS VARCHAR) AS code,
    CAST(coalesce(TRY(json_extract_string(after, '$.name')), '') AS VARCHAR) AS name,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.levelid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.levelid')))) END AS VARCHAR) AS level_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.parentid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.parentid')))) END AS VARCHAR) AS parent_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.catchmentpopulation'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.catchmentpopulation'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.catchmentpopulation'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.catchmentpopulation'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS catchment_population,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.latitude'))) AS DOUBLE), 0.0) AS DOUBLE) AS latitude,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.longitude'))) AS DOUBLE), 0.0) AS DOUBLE) AS longitude
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
