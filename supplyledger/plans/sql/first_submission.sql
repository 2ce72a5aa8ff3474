-- Earliest SUBMITTED change per facility, program and period of regular requisitions in the window.
SELECT r.facility_id, r.program_id, r.processing_period_id, min(sc.created_date) AS submitted_date
FROM stg_status_changes sc
JOIN stg_requisitions r ON r.id = sc.requisition_id
WHERE sc.status = 'SUBMITTED' AND NOT r.emergency AND r.created_date >= TIMESTAMP '2023-07-01 00:00:00'
GROUP BY r.facility_id, r.program_id, r.processing_period_id
