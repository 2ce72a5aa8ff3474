-- Per facility and product: period start dates with lines, those stocked out, and the longest run of stocked-out
-- periods with no reported, not stocked-out period in between.
WITH periods AS (
    SELECT facility_id, orderable_id, period_start_date, max(coalesce(combined_stockout, 0)) AS stocked_out
    FROM mart_stock_status
    WHERE facility_id IS NOT NULL AND orderable_id IS NOT NULL AND period_start_date IS NOT NULL
    GROUP BY 1, 2, 3
), numbered AS (
    SELECT *, sum(1 - stocked_out) OVER (PARTITION BY facility_id, orderable_id ORDER BY period_start_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM periods
), runs AS (
    SELECT facility_id, orderable_id, run, count(*) AS n, sum(stocked_out) AS out_periods
    FROM numbered GROUP BY 1, 2, 3
)
SELECT facility_id, orderable_id, CAST(sum(n) AS BIGINT) AS periods_reported,
       CAST(sum(out_periods) AS BIGINT) AS periods_stocked_out, CAST(max(out_periods) AS BIGINT) AS longest_streak
FROM runs GROUP BY 1, 2
