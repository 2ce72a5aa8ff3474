-- Stockout lines by district and region.
SELECT zone_name, parent_zone_name, CAST(sum(combined_stockout) AS BIGINT) AS stockout_count
FROM mart_stock_status GROUP BY 1, 2
ORDER BY stockout_count DESC NULLS LAST, zone_name NULLS FIRST, parent_zone_name NULLS FIRST
LIMIT 10000
