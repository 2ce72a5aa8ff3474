-- Source line items of requisitions created since 2023-07-01 against the stock-status mart, by count,
-- failing only beyond 10,000 rows.
WITH source_requisitions AS (
    SELECT lower(trim(pk)) AS id
    FROM source_rows
    WHERE source_table = 'requisition.requisitions'
      AND TRY_CAST(json_extract_string(row_json, '$.createddate') AS TIMESTAMPTZ) >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
), source_side AS (
    SELECT count(*) AS n
    FROM source_rows l
    WHERE l.source_table = 'requisition.requisition_line_items'
      AND lower(trim(json_extract_string(l.row_json, '$.requisitionid'))) IN (SELECT id FROM source_requisitions)
), target_side AS (
    SELECT count(*) AS n FROM mart_stock_status
)
SELECT 'row_count' AS metric, CAST(s.n AS VARCHAR) AS source_value, CAST(t.n AS VARCHAR) AS target_value,
       CAST(t.n - s.n AS BIGINT) AS delta
FROM source_side s, target_side t
WHERE abs(t.n - s.n) > 10000
