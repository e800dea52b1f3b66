SELECT topic, partition_id, msg_offset,
       min(msg_offset) OVER (PARTITION BY partition_id) AS from_offset,
       max(msg_offset) OVER (PARTITION BY partition_id) + 1 AS until_offset,
       'FINAL RESULT:: test :: ' || coalesce(value_text, 'null') AS line
FROM messages
WHERE topic = 'test'
