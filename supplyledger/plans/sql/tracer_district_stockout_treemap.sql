-- Tracer-product stockout rate by district in June 2026.
SELECT zone_name, CAST(avg(combined_stockout) AS DOUBLE) AS stockout_rate
FROM mart_tracer_stock_status
WHERE period_end_date >= DATE '2026-06-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1
ORDER BY 1 NULLS FIRST
LIMIT 1000
