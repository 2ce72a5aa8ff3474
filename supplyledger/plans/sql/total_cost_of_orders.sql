-- Costliest order lines over the ten years before 2026-07-01.
SELECT line_item_id, facility_name, facility_type_name, zone_name, product_name, period_name, total_cost
FROM mart_stock_status
WHERE period_end_date >= DATE '2016-07-01' AND period_end_date < DATE '2026-07-01'
ORDER BY total_cost DESC NULLS LAST, line_item_id NULLS FIRST
LIMIT 10000
