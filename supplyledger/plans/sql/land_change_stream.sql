-- The streaming landing ends with exactly the rows of the batch landing, each message once.
SELECT _topic, _ingested_at, op, ts_ms, before, after, source, transaction FROM land_change_messages
