-- Monthly consumption by district in whole months 13 to 24 before July 2026: June 2024 through May 2025.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, zone_name,
       CAST(sum(total_consumed_quantity) AS BIGINT) AS consumption
FROM mart_stock_status
WHERE period_end_date >= DATE '2024-06-01' AND period_end_date < DATE '2025-06-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 50000
