WITH marked AS (
    SELECT m.*, r.msg_ts IS NOT NULL AS replayed
    FROM messages m LEFT JOIN replayed_messages r USING (topic, partition_id, msg_offset)
)
SELECT s.partition_id AS salary_partition, s.msg_offset AS salary_offset,
       p.partition_id AS person_partition, p.msg_offset AS person_offset, value_text AS name,
       CASE WHEN NOT p.replayed THEN 'salary' WHEN NOT s.replayed THEN 'person' ELSE 'both' END
           AS replayed_side
FROM marked s JOIN marked p USING (value_text)
WHERE s.topic = 'example' AND p.topic = 'test' AND (s.replayed OR p.replayed)
