-- Monthly consumption by district over the twelve whole months before June 2026... through May 2026.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, zone_name, sum(total_consumed_quantity) AS consumption
FROM mart_stock_status
WHERE period_end_date >= DATE '2025-06-01' AND period_end_date < DATE '2026-06-01'
GROUP BY 1, 2
