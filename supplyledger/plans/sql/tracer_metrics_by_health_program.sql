-- Named tracer metrics per health programme.
SELECT health_program, count(*) AS count, sum(combined_stockout) AS stockout_count,
       avg(combined_stockout) AS stockout_rate, count(*) FILTER (WHERE stock_on_hand = 0) AS stockout_line_count,
       count(DISTINCT facility_id) AS facilities,
       count(DISTINCT facility_id) FILTER (WHERE stock_status = 'Understocked') / nullif(count(DISTINCT facility_id), 0) AS pct_facilities_understocked,
       count(DISTINCT facility_id) FILTER (WHERE stock_status = 'Adequately stocked') / nullif(count(DISTINCT facility_id), 0) AS pct_facilities_adequately_stocked,
       count(DISTINCT facility_id) FILTER (WHERE stock_status = 'Overstocked') / nullif(count(DISTINCT facility_id), 0) AS pct_facilities_overstocked
FROM mart_tracer_stock_status GROUP BY 1
