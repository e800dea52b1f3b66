SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset
FROM topic_log
WHERE topic = 'test'
GROUP BY topic, partition_id
