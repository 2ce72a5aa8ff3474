-- The count metric of the count-only marts and total requisitions of the regional mart.
SELECT 'mart_facility_directory' AS dataset, 'count' AS metric, count(*) AS value FROM mart_facility_directory
UNION ALL
SELECT 'mart_requisition_summary', 'count', count(*) FROM mart_requisition_summary
UNION ALL
SELECT 'mart_non_reporting_facilities', 'count', count(*) FROM mart_non_reporting_facilities
UNION ALL
SELECT 'mart_logistics_summary', 'count', count(*) FROM mart_logistics_summary
UNION ALL
SELECT 'mart_requisition_by_region', 'total_requisitions', CAST(coalesce(sum(requisition_count), 0) AS BIGINT)
FROM mart_requisition_by_region
