-- The fifteen captured source tables as change-log topics.
SELECT * FROM (VALUES
    ('lmis.referencedata.facilities'), ('lmis.referencedata.facility_types'),
    ('lmis.referencedata.geographic_zones'), ('lmis.referencedata.orderables'),
    ('lmis.referencedata.processing_periods'), ('lmis.referencedata.processing_schedules'),
    ('lmis.referencedata.programs'), ('lmis.referencedata.requisition_group_members'),
    ('lmis.referencedata.requisition_group_program_schedules'), ('lmis.referencedata.supported_programs'),
    ('lmis.requisition.requisitions'), ('lmis.requisition.requisition_line_items'),
    ('lmis.requisition.status_changes'), ('lmis.requisition.stock_adjustments'),
    ('lmis.requisition.stock_adjustment_reasons')
) AS t(topic)
