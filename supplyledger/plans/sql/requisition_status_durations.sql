-- Days from each requisition's first submission to its decisive status change, per program and month of the
-- submission; decisions dated before the submission are left out.
WITH submitted AS (
    SELECT requisition_id, min(created_date) AS submitted_at
    FROM stg_status_changes
    WHERE status = 'SUBMITTED' AND requisition_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY 1
), pairs AS (
    SELECT r.program_name, s.submitted_at,
           CAST(epoch(l.status_change_date) AS BIGINT) - CAST(epoch(s.submitted_at) AS BIGINT) AS seconds
    FROM submitted s
    JOIN latest_status_change l ON l.requisition_id = s.requisition_id
    LEFT JOIN mart_requisition_summary r ON r.requisition_id = s.requisition_id
    WHERE l.status_change_date IS NOT NULL
)
SELECT program_name, CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS requisitions,
       avg(seconds) / 86400.0 AS avg_days, max(seconds) / 86400.0 AS max_days
FROM pairs
WHERE seconds >= 0
GROUP BY 1, 2
