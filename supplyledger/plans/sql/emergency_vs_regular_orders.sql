-- Distinct requisitions with receipts, emergency versus regular, over the ten years before 2026-07-01.
SELECT emergency, requisition_count,
       CAST(requisition_count AS DOUBLE) / CAST(sum(requisition_count) OVER () AS DOUBLE) AS share
FROM (
    SELECT emergency, count(DISTINCT requisition_id) AS requisition_count
    FROM mart_stock_status
    WHERE total_received_quantity > 0
      AND period_end_date >= DATE '2016-07-01' AND period_end_date < DATE '2026-07-01'
    GROUP BY 1
)
ORDER BY requisition_count DESC NULLS LAST, emergency NULLS FIRST
LIMIT 10000
