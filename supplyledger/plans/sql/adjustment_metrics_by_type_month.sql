-- Named adjustment metrics per reason type and month of the status change.
SELECT reason_type, CAST(date_trunc('month', status_change_date) AS DATE) AS month, count(*) AS count,
       sum(adjustment_quantity) AS total_quantity, sum(signed_quantity) AS net_quantity
FROM mart_adjustments GROUP BY 1, 2
