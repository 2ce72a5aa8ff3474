-- Facility, program and period triples a facility must report, periods ending on or after 2023-07-01.
WITH assigned AS (
  SELECT DISTINCT sp.facility_id, sp.program_id, g.processing_schedule_id
  FROM stg_supported_programs sp
  JOIN stg_requisition_group_members m ON m.facility_id = sp.facility_id
  JOIN stg_requisition_group_program_schedules g
    ON g.requisition_group_id = m.requisition_group_id AND g.program_id = sp.program_id
  WHERE sp.active
)
SELECT DISTINCT a.facility_id, a.program_id, a.processing_schedule_id, pp.id AS processing_period_id
FROM assigned a
JOIN stg_processing_periods pp ON pp.processing_schedule_id = a.processing_schedule_id
WHERE pp.end_date >= DATE '2023-07-01'
