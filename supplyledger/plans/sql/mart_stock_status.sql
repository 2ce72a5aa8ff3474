-- One row per line item whose requisition was created on or after 2023-07-01 (as_of 2026-07-01 minus 3 years).
WITH rows AS (
  SELECT li.*, r.emergency, r.modified_date AS requisition_modified_date,
         c.facility_id, c.facility_code, c.facility_name, c.facility_active, c.facility_enabled,
         c.facility_type_name, c.geographic_zone_name AS zone_name, c.parent_zone_name,
         p.name AS program_name, p.code AS program_code, pp.name AS period_name, pp.start_date AS period_start_date,
         pp.end_date AS period_end_date, s.name AS schedule_name, o.id AS product_id, o.code AS product_code,
         o.full_product_name AS product_name,
         CASE WHEN li.stock_on_hand = 0 OR li.beginning_balance = 0 OR li.max_periods_of_stock = 0
                   OR li.total_stockout_days > 0 THEN 1 ELSE 0 END AS stockout
  FROM stg_requisition_line_items li
  JOIN stg_requisitions r ON r.id = li.requisition_id
  LEFT JOIN facility_chain c ON c.facility_id = r.facility_id
  LEFT JOIN stg_programs p ON p.id = r.program_id
  LEFT JOIN stg_processing_periods pp ON pp.id = r.processing_period_id
  LEFT JOIN stg_processing_schedules s ON s.id = pp.processing_schedule_id
  LEFT JOIN stg_orderables o ON o.id = li.orderable_id
  WHERE r.created_date >= TIMESTAMP '2023-07-01 00:00:00'
)
SELECT id AS line_item_id, requisition_id, facility_id, facility_code, facility_name, facility_active,
       facility_enabled, facility_type_name, zone_name, parent_zone_name, program_name, program_code,
       period_name, period_start_date, period_end_date, schedule_name, product_id AS orderable_id, product_code,
       product_name, beginning_balance, total_received_quantity, total_consumed_quantity,
       total_losses_and_adjustments, stock_on_hand, total_stockout_days, average_consumption,
       adjusted_consumption, max_periods_of_stock, calculated_order_quantity, requested_quantity,
       approved_quantity, packs_to_ship, price_per_pack, total_cost,
       CASE WHEN average_consumption > 0
            THEN round_even(CAST(stock_on_hand AS DOUBLE) / average_consumption, 1) ELSE 0.0 END AS months_of_stock,
       CAST(stockout AS INTEGER) AS combined_stockout,
       CASE WHEN max_periods_of_stock > 6 THEN 'Overstocked'
            WHEN max_periods_of_stock < 3 AND stockout = 1 THEN 'Stocked Out'
            WHEN max_periods_of_stock > 0 AND max_periods_of_stock < 3 THEN 'Understocked'
            ELSE 'Adequately stocked' END AS stock_status,
       emergency, requisition_modified_date,
       CASE WHEN requisition_modified_date IS NULL THEN NULL
            WHEN day(requisition_modified_date) <= 10 THEN 'Before 10th'
            WHEN day(requisition_modified_date) <= 20 THEN 'Between 10th - 20th'
            ELSE 'After 20th' END AS order_timeliness,
       _cdc_ts
FROM rows
