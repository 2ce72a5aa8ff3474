-- Adjusted quantity by reason and program in June 2026.
SELECT reason_name, program_name, CAST(sum(adjustment_quantity) AS BIGINT) AS total_quantity
FROM mart_adjustments
WHERE status_change_date >= TIMESTAMP '2026-06-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
ORDER BY total_quantity DESC NULLS LAST, reason_name NULLS FIRST, program_name NULLS FIRST
LIMIT 10000
