-- Stockout lines by product.
SELECT product_name, product_code, sum(combined_stockout) AS stockout_count
FROM mart_stock_status GROUP BY 1, 2
