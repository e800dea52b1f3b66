SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(*) AS n_messages, until_offset - from_offset - n_messages AS n_missing,
       concat_ws(' ', topic, partition_id, from_offset, until_offset) AS line
FROM topic_log
GROUP BY topic, partition_id
