-- Distinct non-NULL values of the stockouts dashboard's filter columns.
SELECT DISTINCT filter_column, value FROM (
  UNPIVOT (SELECT program_name, parent_zone_name, zone_name, period_name, facility_name, product_name, stock_status
           FROM mart_stock_status)
  ON program_name, parent_zone_name, zone_name, period_name, facility_name, product_name, stock_status
  INTO NAME filter_column VALUE value)
WHERE value IS NOT NULL
