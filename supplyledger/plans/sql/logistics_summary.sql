-- Rows of the top-five-product logistics mart, newest periods first.
SELECT line_item_id, facility_name, product_code, product_name, period_name, stock_on_hand,
       total_consumed_quantity, average_consumption
FROM mart_logistics_summary
ORDER BY period_end_date DESC NULLS LAST, line_item_id NULLS FIRST
LIMIT 10000
