-- Adjustment count and quantity by district and region in June 2026.
SELECT zone_name, parent_zone_name, count(*) AS adjustment_count,
       CAST(sum(adjustment_quantity) AS BIGINT) AS total_quantity
FROM mart_adjustments
WHERE status_change_date >= TIMESTAMP '2026-06-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
ORDER BY adjustment_count DESC NULLS LAST, zone_name NULLS FIRST, parent_zone_name NULLS FIRST,
         total_quantity NULLS FIRST
LIMIT 10000
