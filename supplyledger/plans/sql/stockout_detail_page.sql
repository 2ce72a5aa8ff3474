-- Matches 26 to 50 of the stockout lines at facilities with "health" in their name, newest period first.
WITH matching AS (
  SELECT row_number() OVER (ORDER BY period_end_date DESC NULLS LAST, line_item_id) AS position, count(*) OVER () AS matches, *
  FROM mart_stock_status
  WHERE combined_stockout = 1 AND facility_name ILIKE '%health%'
)
SELECT position, matches, line_item_id, facility_name, zone_name, product_name, period_name, period_end_date,
       stock_on_hand, total_stockout_days
FROM matching WHERE position BETWEEN 26 AND 50
