-- One row per adjustment of a line item whose requisition is in the window.
SELECT a.id AS adjustment_id, a.quantity AS adjustment_quantity, li.id AS line_item_id,
       r.id AS requisition_id, r.created_date AS requisition_created_date,
       c.facility_id, c.facility_code, c.facility_name, c.facility_active, c.facility_type_name,
       c.geographic_zone_name AS zone_name, c.parent_zone_name, p.name AS program_name, p.code AS program_code,
       pp.name AS period_name, pp.start_date AS period_start_date, pp.end_date AS period_end_date,
       o.id AS orderable_id, o.code AS product_code, o.full_product_name AS product_name,
       l.status_change_status, l.status_change_date,
       rs.reason_id, rs.name AS reason_name, rs.reason_type, rs.reason_category,
       CASE WHEN rs.reason_type = 'DEBIT' THEN -a.quantity ELSE a.quantity END AS signed_quantity,
       a._cdc_ts
FROM stg_stock_adjustments a
JOIN stg_requisition_line_items li ON li.id = a.requisition_line_item_id
JOIN stg_requisitions r ON r.id = li.requisition_id AND r.created_date >= TIMESTAMP '2023-07-01 00:00:00'
LEFT JOIN facility_chain c ON c.facility_id = r.facility_id
LEFT JOIN stg_programs p ON p.id = r.program_id
LEFT JOIN stg_processing_periods pp ON pp.id = r.processing_period_id
LEFT JOIN stg_orderables o ON o.id = li.orderable_id
LEFT JOIN latest_status_change l ON l.requisition_id = r.id
LEFT JOIN stg_stock_adjustment_reasons rs ON rs.reason_id = a.reason_id
