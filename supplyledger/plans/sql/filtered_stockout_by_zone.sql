-- Stockout metrics per zone over the twelve months before 2026-07-01 under two programme and two facility-type
-- selections; the health-programme selection names a column the stock-status mart lacks and is ignored.
SELECT zone_name, count(*) AS count, CAST(sum(combined_stockout) AS BIGINT) AS stockout_count,
       CAST(sum(combined_stockout) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS stockout_rate
FROM mart_stock_status
WHERE period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
  AND program_name IN ('Essential Medicines', 'Family Planning')
  AND facility_type_name IN ('Health Centre', 'Dispensary')
GROUP BY 1
