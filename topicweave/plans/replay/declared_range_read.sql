SELECT topic, partition_id, msg_offset, key_text, value_text
FROM messages
WHERE (topic = 'test' AND partition_id = 0 OR topic = 'example' AND partition_id = 1)
  AND msg_offset >= 0 AND msg_offset < 100
