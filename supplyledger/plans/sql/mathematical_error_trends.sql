-- Monthly quantity of mathematical-error adjustments over the eleven months before 2026-07-01.
SELECT CAST(date_trunc('month', status_change_date) AS DATE) AS month, reason_name,
       CAST(sum(adjustment_quantity) AS BIGINT) AS total_quantity
FROM mart_adjustments
WHERE lower(reason_name) IN ('positive mathematical error', 'negative mathematical error')
  AND status_change_date >= TIMESTAMP '2025-08-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10000
