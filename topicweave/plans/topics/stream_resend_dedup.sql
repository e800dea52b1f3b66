SELECT topic, partition_id, msg_offset, msg_ts, key_text, value_text
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_id, msg_ts, msg_key, msg_value ORDER BY msg_offset) = 1
