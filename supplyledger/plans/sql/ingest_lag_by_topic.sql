-- Per captured topic: events, events landed more than 24 hours (86,400,000 ms) after commit, the largest lag,
-- and the late share of the events with a commit time.
WITH lags AS (
    SELECT _topic, epoch_us(_ingested_at) // 1000 - ts_ms AS lag_ms FROM change_log
), per_topic AS (
    SELECT _topic, count(*) AS events, count(lag_ms) AS timed, count_if(lag_ms > 86400000) AS late_events,
           max(lag_ms) AS max_lag_ms
    FROM lags GROUP BY 1
)
SELECT t.topic, CAST(coalesce(p.events, 0) AS BIGINT) AS events, CAST(coalesce(p.late_events, 0) AS BIGINT) AS late_events,
       CAST(p.max_lag_ms AS BIGINT) AS max_lag_ms,
       CAST(p.late_events AS DOUBLE) / CAST(nullif(p.timed, 0) AS DOUBLE) AS late_share
FROM captured_topics t
LEFT JOIN per_topic p ON p._topic = t.topic
