-- The change log with one row per event: copies differ in their ingest time alone, and the last one stays.
SELECT _topic, max(_ingested_at) AS _ingested_at, op, ts_ms, before, after, source, transaction
FROM change_log
GROUP BY _topic, op, ts_ms, before, after, source, transaction
