-- Stock-status lines whose total losses and adjustments differ from the signed sum of their rows in the
-- adjustments mart (0 without any), per program and month of the period end.
WITH per_line AS (
    SELECT line_item_id, count(*) AS adjustments, coalesce(sum(signed_quantity), 0) AS adjusted
    FROM mart_adjustments
    WHERE line_item_id IS NOT NULL
    GROUP BY 1
), lines AS (
    SELECT s.program_name, CAST(date_trunc('month', s.period_end_date) AS DATE) AS month,
           a.adjustments,
           abs(coalesce(s.total_losses_and_adjustments, 0) - coalesce(a.adjusted, 0)) AS difference
    FROM mart_stock_status s LEFT JOIN per_line a ON s.line_item_id = a.line_item_id
)
SELECT program_name, month, count(*) AS lines, count_if(adjustments IS NOT NULL) AS lines_with_adjustments,
       count_if(difference <> 0) AS lines_off_total, CAST(coalesce(sum(difference), 0) AS BIGINT) AS total_abs_difference
FROM lines GROUP BY 1, 2
