SELECT partition_id, msg_offset, 'topic : test value : ' || coalesce(value_text, 'null') AS line
FROM messages
WHERE topic = 'test'
