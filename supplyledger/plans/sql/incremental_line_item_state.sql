-- Line-item state kept incrementally equals the full rebuild, change metadata included.
SELECT id, requisition_id, orderable_id, orderable_version_number, stock_on_hand, total_consumed_quantity,
       _cdc_ts_ms, _cdc_ts, _cdc_op
FROM stg_requisition_line_items
