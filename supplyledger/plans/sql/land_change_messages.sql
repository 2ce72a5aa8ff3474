-- Change-log rows of the well-formed, non-tombstone messages of captured topics; row images as compact JSON text.
SELECT topic AS _topic, CAST(kafka_timestamp AS TIMESTAMPTZ) AS _ingested_at,
       json_extract_string(value, '$.op') AS op,
       TRY_CAST(trim(json_extract_string(value, '$.ts_ms')) AS BIGINT) AS ts_ms,
       json_extract_string(value, '$.before') AS before,
       json_extract_string(value, '$.after') AS after,
       json_extract_string(value, '$.source') AS source,
       json_extract_string(value, '$.transaction') AS transaction
FROM change_messages
WHERE topic IN (SELECT topic FROM captured_topics) AND value IS NOT NULL
  AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND coalesce(trim(json_extract_string(value, '$.op')), '') <> ''
