-- Adjustment count and quantity by facility, period and reason in June 2026, the month before the reporting date.
SELECT facility_name, period_name, reason_name, count(*) AS adjustment_count,
       CAST(sum(adjustment_quantity) AS BIGINT) AS total_quantity
FROM mart_adjustments
WHERE status_change_date >= TIMESTAMP '2026-06-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2, 3
ORDER BY adjustment_count DESC NULLS LAST, facility_name NULLS FIRST, period_name NULLS FIRST,
         reason_name NULLS FIRST, total_quantity NULLS FIRST
LIMIT 10000
