-- Per connector over the five minutes before 2026-07-01 UTC: NOT_STARTED while a snapshot runs or no position
-- is reported, ADVANCING when the position moved, STUCK otherwise or without heartbeats in the window.
WITH beats AS (
    SELECT connector, emitted_at, source_lsn, snapshot_running,
           emitted_at >= TIMESTAMPTZ '2026-06-30 23:55:00+00' AND emitted_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
               AS in_window
    FROM connector_heartbeats
), per_connector AS (
    SELECT connector, max(emitted_at) AS last_heartbeat_at,
           count_if(in_window) AS beats,
           count_if(in_window AND snapshot_running) AS snapshots,
           count(CASE WHEN in_window THEN source_lsn END) AS positions,
           max(CASE WHEN in_window THEN source_lsn END) AS max_lsn,
           min(CASE WHEN in_window THEN source_lsn END) AS min_lsn
    FROM beats GROUP BY 1
)
SELECT connector, last_heartbeat_at,
       CASE WHEN beats = 0 THEN 'STUCK'
            WHEN snapshots > 0 OR positions = 0 THEN 'NOT_STARTED'
            WHEN max_lsn > min_lsn THEN 'ADVANCING'
            ELSE 'STUCK' END AS status
FROM per_connector
