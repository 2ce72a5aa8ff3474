-- Adjusted consumption per product, one column for each of the twelve months before 2026-07-01.
SELECT product_code, product_name,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-07-01') AS BIGINT) AS m2025_07,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-08-01') AS BIGINT) AS m2025_08,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-09-01') AS BIGINT) AS m2025_09,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-10-01') AS BIGINT) AS m2025_10,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-11-01') AS BIGINT) AS m2025_11,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2025-12-01') AS BIGINT) AS m2025_12,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-01-01') AS BIGINT) AS m2026_01,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-02-01') AS BIGINT) AS m2026_02,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-03-01') AS BIGINT) AS m2026_03,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-04-01') AS BIGINT) AS m2026_04,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-05-01') AS BIGINT) AS m2026_05,
       CAST(sum(adjusted_consumption) FILTER (WHERE date_trunc('month', period_end_date) = DATE '2026-06-01') AS BIGINT) AS m2026_06
FROM mart_stock_status
WHERE period_end_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
GROUP BY product_code, product_name
