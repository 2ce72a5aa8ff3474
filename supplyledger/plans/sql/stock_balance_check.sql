-- Lines whose stock on hand differs from beginning balance + received - consumed + losses and adjustments,
-- per program and month of the period end, with the total absolute difference.
WITH lines AS (
    SELECT program_name, CAST(date_trunc('month', period_end_date) AS DATE) AS month,
           abs(coalesce(stock_on_hand, 0)
               - (coalesce(beginning_balance, 0) + coalesce(total_received_quantity, 0)
                  - coalesce(total_consumed_quantity, 0) + coalesce(total_losses_and_adjustments, 0))) AS difference
    FROM mart_stock_status
)
SELECT program_name, month, count(*) AS lines, count_if(difference <> 0) AS lines_off_balance,
       CAST(coalesce(sum(difference), 0) AS BIGINT) AS total_abs_difference
FROM lines GROUP BY 1, 2
