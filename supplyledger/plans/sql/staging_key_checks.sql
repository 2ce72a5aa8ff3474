-- Not-null and uniqueness failures of every staging table's key, one row per check even when it passes.
WITH checks AS (
    SELECT 'stg_facilities' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_facilities
    UNION ALL
    SELECT 'stg_facilities', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_facilities WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_facility_types' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_facility_types
    UNION ALL
    SELECT 'stg_facility_types', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_facility_types WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_geographic_zones' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_geographic_zones
    UNION ALL
    SELECT 'stg_geographic_zones', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_geographic_zones WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_orderables' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_orderables
    UNION ALL
    SELECT 'stg_orderables', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_orderables WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_processing_periods' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_processing_periods
    UNION ALL
    SELECT 'stg_processing_periods', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_processing_periods WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_processing_schedules' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_processing_schedules
    UNION ALL
    SELECT 'stg_processing_schedules', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_processing_schedules WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_programs' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_programs
    UNION ALL
    SELECT 'stg_programs', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_programs WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_requisition_group_members' AS table_name, 'requisition_group_id' AS column_name, 'not_null' AS "check",
           count_if(requisition_group_id IS NULL) AS failures FROM stg_requisition_group_members
    UNION ALL
    SELECT 'stg_requisition_group_members' AS table_name, 'facility_id' AS column_name, 'not_null' AS "check",
           count_if(facility_id IS NULL) AS failures FROM stg_requisition_group_members
    UNION ALL
    SELECT 'stg_requisition_group_program_schedules' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_requisition_group_program_schedules
    UNION ALL
    SELECT 'stg_requisition_group_program_schedules', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_requisition_group_program_schedules WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_supported_programs' AS table_name, 'facility_id' AS column_name, 'not_null' AS "check",
           count_if(facility_id IS NULL) AS failures FROM stg_supported_programs
    UNION ALL
    SELECT 'stg_supported_programs' AS table_name, 'program_id' AS column_name, 'not_null' AS "check",
           count_if(program_id IS NULL) AS failures FROM stg_supported_programs
    UNION ALL
    SELECT 'stg_requisitions' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_requisitions
    UNION ALL
    SELECT 'stg_requisitions', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_requisitions WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_requisition_line_items' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_requisition_line_items
    UNION ALL
    SELECT 'stg_requisition_line_items', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_requisition_line_items WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_status_changes' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_status_changes
    UNION ALL
    SELECT 'stg_status_changes', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_status_changes WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_stock_adjustments' AS table_name, 'id' AS column_name, 'not_null' AS "check",
           count_if(id IS NULL) AS failures FROM stg_stock_adjustments
    UNION ALL
    SELECT 'stg_stock_adjustments', 'id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM stg_stock_adjustments WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
    UNION ALL
    SELECT 'stg_stock_adjustment_reasons' AS table_name, 'reason_id' AS column_name, 'not_null' AS "check",
           count_if(reason_id IS NULL) AS failures FROM stg_stock_adjustment_reasons
    UNION ALL
    SELECT 'stg_stock_adjustment_reasons', 'reason_id', 'unique',
           (SELECT count(*) FROM (SELECT reason_id FROM stg_stock_adjustment_reasons WHERE reason_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM (SELECT 1)
)
SELECT table_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
