-- Requisitions by region and status.
SELECT region, status, CAST(sum(requisition_count) AS BIGINT) AS total_requisitions
FROM mart_requisition_by_region
GROUP BY 1, 2
ORDER BY total_requisitions DESC NULLS LAST, region NULLS FIRST, status NULLS FIRST
LIMIT 100
