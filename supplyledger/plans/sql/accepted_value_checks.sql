-- Values outside the accepted lists of status and classification columns, with their row counts; NULL passes.
WITH statuses AS (
    SELECT * FROM (VALUES ('INITIATED'), ('SUBMITTED'), ('AUTHORIZED'), ('IN_APPROVAL'), ('APPROVED'),
                          ('RELEASED'), ('RELEASED_WITHOUT_ORDER'), ('SKIPPED'), ('REJECTED')) AS s(status)
), offending AS (
    SELECT 'stg_requisitions' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value
    FROM stg_requisitions WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM statuses)
    UNION ALL
    SELECT 'mart_requisition_summary', 'status', CAST(status AS VARCHAR)
    FROM mart_requisition_summary WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM statuses)
    UNION ALL
    SELECT 'mart_stock_status', 'stock_status', CAST(stock_status AS VARCHAR)
    FROM mart_stock_status WHERE stock_status IS NOT NULL
        AND stock_status NOT IN ('Stocked Out', 'Understocked', 'Adequately stocked', 'Overstocked', 'Unknown')
    UNION ALL
    SELECT 'mart_stock_status', 'combined_stockout', CAST(combined_stockout AS VARCHAR)
    FROM mart_stock_status WHERE combined_stockout IS NOT NULL AND combined_stockout NOT IN (0, 1)
    UNION ALL
    SELECT 'mart_reporting_status', 'reporting_status', CAST(reporting_status AS VARCHAR)
    FROM mart_reporting_status WHERE reporting_status IS NOT NULL
        AND reporting_status NOT IN ('Reported', 'Did not report')
    UNION ALL
    SELECT 'mart_reporting_status', 'submitted_week_of_month', CAST(submitted_week_of_month AS VARCHAR)
    FROM mart_reporting_status WHERE submitted_week_of_month IS NOT NULL
        AND submitted_week_of_month NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'mart_non_reporting_facilities', 'reporting_status', CAST(reporting_status AS VARCHAR)
    FROM mart_non_reporting_facilities WHERE reporting_status IS NOT NULL AND reporting_status <> 'Did not report'
    UNION ALL
    SELECT 'mart_requisition_by_region', 'status', CAST(status AS VARCHAR)
    FROM mart_requisition_by_region WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM statuses)
)
SELECT table_name, column_name, value, count(*) AS failures
FROM offending GROUP BY 1, 2, 3
