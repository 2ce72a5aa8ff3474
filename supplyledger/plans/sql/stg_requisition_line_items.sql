-- Current typed state of lmis.requisition.requisition_line_items: newest event per key wins, deletes drop the key.
WITH keyed AS (
  SELECT *, lower(coalesce(nullif(trim(TRY(json_extract_string(after, '$.id'))), ''), nullif(trim(TRY(json_extract_string(nullif(before, ''), '$.id'))), ''))) AS id
  FROM change_log
  WHERE _topic = 'lmis.requisition.requisition_line_items'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, _ingested_at DESC NULLS LAST, TRY_CAST(TRY(json_extract_string(source, '$.lsn')) AS BIGINT) DESC NULLS LAST, op DESC NULLS LAST, after DESC NULLS LAST) AS rn
  FROM keyed
  WHERE regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
)
SELECT
    id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.requisitionid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.requisitionid')))) END AS VARCHAR) AS requisition_id,
    CAST(CASE WHEN regexp_matches(lower(trim(TRY(json_extract_string(after, '$.orderableid')))), '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$') THEN lower(trim(TRY(json_extract_string(after, '$.orderableid')))) END AS VARCHAR) AS orderable_id,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.orderableversionnumber'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.orderableversionnumber'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.orderableversionnumber'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.orderableversionnumber'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS orderable_version_number,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.beginningbalance'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.beginningbalance'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.beginningbalance'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.beginningbalance'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS beginning_balance,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalreceivedquantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.totalreceivedquantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalreceivedquantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalreceivedquantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS total_received_quantity,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalconsumedquantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.totalconsumedquantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalconsumedquantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalconsumedquantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS total_consumed_quantity,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.totallossesandadjustments'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.totallossesandadjustments'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.totallossesandadjustments'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.totallossesandadjustments'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS total_losses_and_adjustments,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.stockonhand'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.stockonhand'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.stockonhand'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.stockonhand'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS stock_on_hand,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalstockoutdays'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.totalstockoutdays'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalstockoutdays'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalstockoutdays'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS total_stockout_days,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.averageconsumption'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.averageconsumption'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.averageconsumption'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.averageconsumption'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS average_consumption,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.adjustedconsumption'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.adjustedconsumption'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.adjustedconsumption'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.adjustedconsumption'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS adjusted_consumption,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.maxperiodsofstock'))) AS DOUBLE), 0.0) AS DOUBLE) AS max_periods_of_stock,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.calculatedorderquantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.calculatedorderquantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.calculatedorderquantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.calculatedorderquantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS calculated_order_quantity,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.requestedquantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.requestedquantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.requestedquantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.requestedquantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS requested_quantity,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.approvedquantity'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.approvedquantity'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.approvedquantity'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.approvedquantity'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS approved_quantity,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.packstoship'))) AS BIGINT), CASE WHEN TRY_CAST(trim(TRY(json_extract_string(after, '$.packstoship'))) AS DOUBLE) = floor(TRY_CAST(trim(TRY(json_extract_string(after, '$.packstoship'))) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(TRY(json_extract_string(after, '$.packstoship'))) AS DOUBLE) AS BIGINT) END, 0) AS BIGINT) AS packs_to_ship,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.priceperpack'))) AS DOUBLE), 0.0) AS DOUBLE) AS price_per_pack,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.totalcost'))) AS DOUBLE), 0.0) AS DOUBLE) AS total_cost,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.skipped'))) AS BOOLEAN), false) AS BOOLEAN) AS skipped,
    CAST(coalesce(TRY_CAST(trim(TRY(json_extract_string(after, '$.nonfullsupply'))) AS BOOLEAN), false) AS BOOLEAN) AS non_full_supply,
    ts_ms AS _cdc_ts_ms,
    make_timestamp(ts_ms * 1000) AS _cdc_ts,
    op AS _cdc_op
FROM ranked
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
