-- Tracer stockout rate by period and program over the twelve months before 2026-07-01, lines with average
-- consumption only, one row per cell.
SELECT period_name, program_name, CAST(avg(combined_stockout) AS DOUBLE) AS stockout_rate
FROM mart_tracer_stock_status
WHERE average_consumption IS NOT NULL AND average_consumption <> 0
  AND period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
