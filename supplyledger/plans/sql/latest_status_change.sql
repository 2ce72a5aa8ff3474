-- Per requisition the newest decisive status change; ties by the greatest status.
SELECT requisition_id, status AS status_change_status, created_date AS status_change_date
FROM (
  SELECT requisition_id, status, created_date,
         row_number() OVER (PARTITION BY requisition_id ORDER BY created_date DESC NULLS LAST, status DESC) AS rn
  FROM stg_status_changes
  WHERE status NOT IN ('SKIPPED', 'INITIATED', 'SUBMITTED') AND requisition_id IS NOT NULL
) WHERE rn = 1
