SELECT topic, partition_id, msg_offset, key_text, value_text
FROM replayed_messages
