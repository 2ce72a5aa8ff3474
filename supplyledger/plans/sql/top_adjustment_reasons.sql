-- Adjustment count and quantity by reason and type in June 2026.
SELECT reason_name, reason_type, count(*) AS adjustment_count,
       CAST(sum(adjustment_quantity) AS BIGINT) AS total_quantity
FROM mart_adjustments
WHERE status_change_date >= TIMESTAMP '2026-06-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
ORDER BY adjustment_count DESC NULLS LAST, reason_name NULLS FIRST, reason_type NULLS FIRST,
         total_quantity NULLS FIRST
LIMIT 10000
