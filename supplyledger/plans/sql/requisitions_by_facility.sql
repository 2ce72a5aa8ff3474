-- Requisitions by facility, program and status: the hundred largest groups.
SELECT facility_name, program_name, status, count(requisition_id) AS requisition_count
FROM mart_requisition_summary
GROUP BY 1, 2, 3
ORDER BY requisition_count DESC NULLS LAST, facility_name NULLS FIRST, program_name NULLS FIRST, status NULLS FIRST
LIMIT 100
