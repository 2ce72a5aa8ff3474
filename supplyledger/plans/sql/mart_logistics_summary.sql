-- Stock-status rows of the five products most consumed in the month of the latest period end.
WITH top5 AS (
  SELECT product_name
  FROM mart_stock_status
  WHERE date_trunc('month', period_end_date) = (SELECT date_trunc('month', max(period_end_date)) FROM mart_stock_status)
    AND product_name IS NOT NULL
  GROUP BY product_name
  ORDER BY sum(total_consumed_quantity) DESC, product_name ASC
  LIMIT 5
)
SELECT * FROM mart_stock_status WHERE product_name IN (SELECT product_name FROM top5)
