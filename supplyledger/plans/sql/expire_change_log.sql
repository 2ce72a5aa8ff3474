-- The change log after a 90-day retention by ingest time: rows ingested on or after 2026-04-02 00:00 UTC.
SELECT _topic, _ingested_at, op, ts_ms, before, after, source, transaction
FROM change_log
WHERE _ingested_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
