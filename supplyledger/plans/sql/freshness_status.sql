-- Last ingest time per captured topic; FRESH when at or after 2026-06-30 23:00 UTC (60 minutes before the reporting date).
SELECT t.topic, l.last_ingested_at,
       CASE WHEN l.last_ingested_at >= TIMESTAMPTZ '2026-06-30 23:00:00+00' THEN 'FRESH' ELSE 'STALE' END AS status
FROM captured_topics t
LEFT JOIN (SELECT _topic, max(_ingested_at) AS last_ingested_at FROM change_log GROUP BY 1) l ON l._topic = t.topic
