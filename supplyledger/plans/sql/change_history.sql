-- The three newest events of the facility whose code is F0000005.
SELECT op, ts_ms, _ingested_at, after
FROM change_log
WHERE _topic = 'lmis.referencedata.facilities'
  AND coalesce(CASE WHEN json_valid(after) THEN json_extract_string(after, '$.code') END,
               CASE WHEN json_valid(before) THEN json_extract_string(before, '$.code') END) = 'F0000005'
ORDER BY ts_ms DESC, _ingested_at DESC
LIMIT 3
