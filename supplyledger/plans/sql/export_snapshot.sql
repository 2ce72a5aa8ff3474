-- Manifest of a full export at the reporting date (ts_ms 1782864000000): rows per source table.
SELECT source_table AS table_name, count(*) AS rows, CAST(1782864000000 AS BIGINT) AS ts_ms
FROM source_rows
GROUP BY 1
