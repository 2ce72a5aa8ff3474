-- Fields of the row images of each topic by JSON type, with how often and when they occur.
WITH images AS (
  SELECT _topic, ts_ms, after FROM change_log WHERE CASE WHEN json_valid(after) THEN json_type(after) END = 'OBJECT'
), fields AS (
  SELECT i._topic, i.ts_ms, f.key AS field, CASE f.type
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM images i, json_each(i.after) f
)
SELECT _topic, field, json_type, count(*) AS events,
       (SELECT count(*) FROM images i WHERE i._topic = f._topic) AS topic_events,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM fields f GROUP BY _topic, field, json_type
