-- Current typed state of lmis.referencedata.processing_periods: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.referencedata.processing_periods'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(coalesce(TRY(json_extract_string(after, '$.name')), '') AS VARCHAR) AS name,
    CAST(CASE WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.startdate'))), '^-?[0-9]+$') THEN CAST(DATE '1970-01-01' + TRY_CAST(trim(TRY(json_extract_string(after, '$.startdate'))) AS INTEGER) AS DATE) WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.startdate'))), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(TRY(json_extract_string(after, '$.startdate'))) AS DATE) END AS DATE) AS start_date,
    CAST(CASE WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.enddate'))), '^-?[0-9]+$') THEN CAST(DATE '1970-01-01' + TRY_CAST(trim(TRY(json_extract_string(after, '$.enddate'))) AS INTEGER) AS DATE) WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.enddate'))), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(TRY(json_extract_string(after, '$.enddate'))) AS DATE) END AS DATE) AS end_date,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.processingscheduleid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.processingscheduleid')))) END AS VARCHAR) AS processing_schedule_id,
    CAST(coalesce(TRY(json_extract_string(after, '$.description')), '') AS VARCHAR) AS description
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
