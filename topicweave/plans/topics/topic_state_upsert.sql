SELECT topic, partition_id, hex(msg_key) AS key_hex, msg_offset, value_text
FROM messages
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key)
    AND msg_value IS NOT NULL
