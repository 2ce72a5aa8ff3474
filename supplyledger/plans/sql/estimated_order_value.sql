-- Total cost of orders with receipts by district over the three months before 2026-07-01, summed as decimals.
SELECT zone_name, CAST(sum(CAST(total_cost AS DECIMAL(38, 10))) AS DOUBLE) AS total_cost
FROM mart_stock_status
WHERE total_received_quantity > 0
  AND period_end_date >= DATE '2026-04-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1
ORDER BY total_cost DESC NULLS LAST, zone_name NULLS FIRST
LIMIT 10000
