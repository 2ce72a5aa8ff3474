-- Messages of captured topics with a value that is not valid JSON, or is valid but carries no non-empty op.
WITH candidates AS (
    SELECT topic, value
    FROM change_messages
    WHERE topic IN (SELECT topic FROM captured_topics) AND value IS NOT NULL
), reasons AS (
    SELECT topic,
           CASE WHEN NOT json_valid(value) THEN 'malformed_json'
                WHEN json_type(value) <> 'OBJECT' THEN 'missing_op'
                WHEN coalesce(trim(json_extract_string(value, '$.op')), '') = '' THEN 'missing_op' END AS reason
    FROM candidates
)
SELECT topic, reason, count(*) AS rejected
FROM reasons WHERE reason IS NOT NULL
GROUP BY 1, 2
