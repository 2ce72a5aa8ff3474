-- Row count per captured topic (WARN when empty) and an overall row that fails only when every topic is empty.
WITH per_topic AS (
    SELECT t.topic, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
    FROM captured_topics t
    LEFT JOIN (SELECT _topic, count(*) AS n FROM change_log GROUP BY 1) c ON c._topic = t.topic
)
SELECT topic, row_count, CASE WHEN row_count > 0 THEN 'PASS' ELSE 'WARN' END AS status FROM per_topic
UNION ALL
SELECT 'ALL', CAST(sum(row_count) AS BIGINT), CASE WHEN sum(row_count) > 0 THEN 'PASS' ELSE 'FAIL' END FROM per_topic
