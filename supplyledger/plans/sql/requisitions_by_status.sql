-- Requisitions by status with shares.
SELECT status, count(requisition_id) AS requisition_count,
       count(requisition_id) / sum(count(requisition_id)) OVER () AS share
FROM mart_requisition_summary GROUP BY 1
