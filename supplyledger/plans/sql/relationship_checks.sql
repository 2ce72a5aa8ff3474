-- Staging foreign keys with no parent row, one row per declared relationship.
WITH orphans AS (
    SELECT 'stg_requisitions.facility_id' AS child, 'stg_facilities.id' AS parent, 'warn' AS severity,
           (SELECT count(*) FROM stg_requisitions c WHERE c.facility_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_facilities p WHERE p.id = c.facility_id)) AS failures
    UNION ALL
    SELECT 'stg_requisitions.program_id', 'stg_programs.id', 'warn',
           (SELECT count(*) FROM stg_requisitions c WHERE c.program_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_programs p WHERE p.id = c.program_id))
    UNION ALL
    SELECT 'stg_requisition_line_items.requisition_id', 'stg_requisitions.id', 'fail',
           (SELECT count(*) FROM stg_requisition_line_items c WHERE c.requisition_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_requisitions p WHERE p.id = c.requisition_id))
    UNION ALL
    SELECT 'stg_requisition_line_items.orderable_id', 'stg_orderables.id', 'warn',
           (SELECT count(*) FROM stg_requisition_line_items c WHERE c.orderable_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_orderables p WHERE p.id = c.orderable_id))
    UNION ALL
    SELECT 'stg_processing_periods.processing_schedule_id', 'stg_processing_schedules.id', 'fail',
           (SELECT count(*) FROM stg_processing_periods c WHERE c.processing_schedule_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_processing_schedules p WHERE p.id = c.processing_schedule_id))
)
SELECT child, parent, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM orphans
