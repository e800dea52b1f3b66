SELECT topic, partition_id, msg_offset, topic || '--' || coalesce(value_text, 'null') AS line
FROM messages
WHERE topic IN ('notes', 'test')
