-- Share of June 2026 adjustments by reason.
SELECT reason_name, adjustment_count,
       CAST(adjustment_count AS DOUBLE) / CAST(sum(adjustment_count) OVER () AS DOUBLE) AS share
FROM (
    SELECT reason_name, count(*) AS adjustment_count
    FROM mart_adjustments
    WHERE status_change_date >= TIMESTAMP '2026-06-01 00:00:00' AND status_change_date < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY 1
)
ORDER BY adjustment_count DESC NULLS LAST, reason_name NULLS FIRST
LIMIT 1000
