-- Events per table and operation.
SELECT _topic, op, count(*) AS events FROM change_log GROUP BY 1, 2
