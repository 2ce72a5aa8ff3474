-- Row count per mart; an empty mart fails.
WITH counts AS (
    SELECT 'mart_facility_directory' AS mart, count(*) AS row_count FROM mart_facility_directory
    UNION ALL SELECT 'mart_requisition_summary', count(*) FROM mart_requisition_summary
    UNION ALL SELECT 'mart_stock_status', count(*) FROM mart_stock_status
    UNION ALL SELECT 'mart_adjustments', count(*) FROM mart_adjustments
    UNION ALL SELECT 'mart_reporting_status', count(*) FROM mart_reporting_status
    UNION ALL SELECT 'mart_non_reporting_facilities', count(*) FROM mart_non_reporting_facilities
    UNION ALL SELECT 'mart_logistics_summary', count(*) FROM mart_logistics_summary
    UNION ALL SELECT 'mart_requisition_by_region', count(*) FROM mart_requisition_by_region
    UNION ALL SELECT 'mart_tracer_stock_status', count(*) FROM mart_tracer_stock_status
)
SELECT mart, CAST(row_count AS BIGINT) AS row_count, CASE WHEN row_count > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts
