-- Stock-status rows of tracer products with their health programme.
SELECT m.* EXCLUDE (emergency, requisition_modified_date, order_timeliness, _cdc_ts), t.health_program
FROM mart_stock_status m
JOIN tracer_products t ON t.product_code = m.product_code
