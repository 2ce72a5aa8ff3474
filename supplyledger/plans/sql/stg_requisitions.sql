-- Current typed state of lmis.requisition.requisitions: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.requisition.requisitions'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(coalesce(TRY(json_extract_string(after, '$.status')), '') AS VARCHAR) AS status,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.emergency'))) AS BOOLEAN), false) AS BOOLEAN) AS emergency,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.facilityid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.facilityid')))) END AS VARCHAR) AS facility_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.programid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.programid')))) END AS VARCHAR) AS program_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.processingperiodid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.processingperiodid')))) END AS VARCHAR) AS processing_period_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.supervisorynodeid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.supervisorynodeid')))) END AS VARCHAR) AS supervisory_node_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.numberofmonthsinperiod'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.numberofmonthsinperiod'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.numberofmonthsinperiod'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.numberofmonthsinperiod'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS number_of_months_in_period,
    CAST(CASE WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.createddate'))), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN date_trunc('second', timezone('UTC', TRY_CAST(trim(TRY(json_extract_string(after, '$.createddate'))) AS TIMESTAMPTZ))) END AS TIMESTAMP) AS created_date,
    CAST(CASE WHEN regexp_matches(trim(TRY(json_extract_string(after, '$.modifieddate'))), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN date_trunc('second', timezone('UTC', TRY_CAST(trim(TRY(json_extract_string(after, '$.modifieddate'))) AS TIMESTAMPTZ))) END AS TIMESTAMP) AS modified_date,
    ts_ms AS _cdc_ts_ms,
    make_timestamp(ts_ms * 1000) AS _cdc_ts,
    op AS _cdc_op
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
