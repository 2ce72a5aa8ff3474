-- Consumed over adjusted consumption by month and district over the twelve months before 2026-07-01; 0 when nothing was adjusted.
SELECT CAST(date_trunc('month', period_end_date) AS DATE) AS month, zone_name,
       CASE WHEN sum(adjusted_consumption) = 0 THEN 0.0
            ELSE CAST(sum(total_consumed_quantity) AS DOUBLE) / CAST(sum(adjusted_consumption) AS DOUBLE) END
           AS consumption_ratio
FROM mart_stock_status
WHERE period_end_date >= DATE '2025-07-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
