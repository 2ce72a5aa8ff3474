-- Versions of each facility: an event holds until the next one, equal neighbours are one version, deletes end it.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.facilities'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms ORDER BY _ingested_at DESC, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
), typed AS (
  SELECT id, ts_ms, op IS NOT DISTINCT FROM 'd' AS gone,
    CAST(coalesce(TRY(json_extract_string(after, '$.code')), '') AS VARCHAR) AS code,
    CAST(coalesce(TRY(json_extract_string(after, '$.name')), '') AS VARCHAR) AS name,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.active'))) AS BOOLEAN), false) AS BOOLEAN) AS active,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.enabled'))) AS BOOLEAN), false) AS BOOLEAN) AS enabled,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.geographiczoneid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.geographiczoneid')))) END AS VARCHAR) AS geographic_zone_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.typeid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.typeid')))) END AS VARCHAR) AS type_id
  FROM ranked WHERE rn = 1
), steps AS (
  SELECT *, lag(row(gone, code, name, active, enabled, geographic_zone_id, type_id)) OVER w AS last, lag(gone) OVER w AS last_gone, lag(ts_ms) OVER w IS NULL AS first FROM typed
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms)
), turns AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS until FROM steps
  WHERE CASE WHEN gone THEN NOT first AND NOT last_gone ELSE first OR last_gone OR last IS DISTINCT FROM row(gone, code, name, active, enabled, geographic_zone_id, type_id) END
)
SELECT id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to, code, name, active, enabled, geographic_zone_id, type_id
FROM turns WHERE NOT gone
