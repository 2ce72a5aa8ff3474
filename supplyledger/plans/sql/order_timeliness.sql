-- Line items (not requisitions) by order timeliness in June 2026, with shares.
SELECT order_timeliness, line_count,
       CAST(line_count AS DOUBLE) / CAST(sum(line_count) OVER () AS DOUBLE) AS share
FROM (
    SELECT order_timeliness, count(requisition_id) AS line_count
    FROM mart_stock_status
    WHERE period_end_date >= DATE '2026-06-01' AND period_end_date < DATE '2026-07-01'
    GROUP BY 1
)
ORDER BY line_count DESC NULLS LAST, order_timeliness NULLS FIRST
LIMIT 25
