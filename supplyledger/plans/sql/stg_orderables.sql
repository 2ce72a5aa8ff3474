-- Current typed state of lmis.referencedata.orderables: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.orderables'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN op = 'd' THEN 0 ELSE coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.versionnumber'))) AS BIGINT), 0) END DESC, ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(coalesce(TRY(json_extract_string(after, '$.code')), '') AS VARCHAR) AS code,
    CAST(coalesce(TRY(json_extract_string(after, '$.fullproductname')), '') AS VARCHAR) AS full_product_name,
    CAST(coalesce(TRY(json_extract_string(after, '$.description')), '') AS VARCHAR) AS description,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.netcontent'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.netcontent'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.netcontent'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.netcontent'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS net_content,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.packroundingthreshold'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.packroundingthreshold'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.packroundingthreshold'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.packroundingthreshold'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS pack_rounding_threshold,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.roundtozero'))) AS BOOLEAN), false) AS BOOLEAN) AS round_to_zero,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.versionnumber'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.versionnumber'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.versionnumber'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.versionnumber'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS version_number
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
