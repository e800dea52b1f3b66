WITH marked AS (
    SELECT m.*, coalesce(msg_offset >= saved_offset, true) AS is_new
    FROM messages m
    LEFT JOIN (FROM saved_offsets WHERE consumer_group = 'joiner') USING (topic, partition_id)
)
SELECT s.partition_id AS salary_partition, s.msg_offset AS salary_offset,
       p.partition_id AS person_partition, p.msg_offset AS person_offset, value_text AS name,
       CASE WHEN NOT p.is_new THEN 'salary' WHEN NOT s.is_new THEN 'person' ELSE 'both' END
           AS new_side
FROM marked s JOIN marked p USING (value_text)
WHERE s.topic = 'example' AND p.topic = 'test' AND (s.is_new OR p.is_new)
