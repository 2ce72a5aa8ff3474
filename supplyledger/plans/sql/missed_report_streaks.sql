-- Per facility and program: period start dates with an obligation that has ended by now, those missed ('Did not report'), and the
-- longest run of missed periods with no reported period in between.
WITH periods AS (
    SELECT facility_id, program_code, period_start_date,
           max(CASE WHEN reporting_status = 'Did not report' THEN 1 ELSE 0 END) AS missed
    FROM mart_reporting_status
    WHERE facility_id IS NOT NULL AND program_code IS NOT NULL AND period_start_date IS NOT NULL
      AND period_end_date < DATE '2026-07-01'
    GROUP BY 1, 2, 3
), numbered AS (
    SELECT *, sum(1 - missed) OVER (PARTITION BY facility_id, program_code ORDER BY period_start_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM periods
), runs AS (
    SELECT facility_id, program_code, run, count(*) AS n, sum(missed) AS missed_periods
    FROM numbered GROUP BY 1, 2, 3
)
SELECT facility_id, program_code, CAST(sum(n) AS BIGINT) AS periods_obligated,
       CAST(sum(missed_periods) AS BIGINT) AS periods_missed, CAST(max(missed_periods) AS BIGINT) AS longest_missed_streak
FROM runs GROUP BY 1, 2
