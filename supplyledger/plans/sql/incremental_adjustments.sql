-- The adjustments mart, which an incremental run must equal.
SELECT adjustment_id, line_item_id, requisition_id, requisition_created_date, status_change_status, status_change_date,
       reason_id, reason_name, reason_type, adjustment_quantity, signed_quantity, _cdc_ts
FROM mart_adjustments
