-- Stockout lines by facility.
SELECT facility_name, zone_name, CAST(sum(combined_stockout) AS BIGINT) AS stockout_count
FROM mart_stock_status GROUP BY 1, 2
ORDER BY stockout_count DESC NULLS LAST, facility_name NULLS FIRST, zone_name NULLS FIRST
LIMIT 10000
