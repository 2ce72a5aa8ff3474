-- The incrementally kept stock-status mart equals the full build on its fact columns.
SELECT line_item_id, requisition_id, stock_on_hand, months_of_stock, combined_stockout, stock_status, _cdc_ts
FROM mart_stock_status
