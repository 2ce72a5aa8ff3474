-- Line items per stock status with shares.
SELECT stock_status, count(line_item_id) AS line_count,
       count(line_item_id) / sum(count(line_item_id)) OVER () AS share
FROM mart_stock_status GROUP BY 1
