SELECT consumer_group, topic, partition_id, msg_offset, value_text
FROM messages
JOIN (SELECT DISTINCT consumer_group, topic FROM consumer_batches) USING (topic)
LEFT JOIN saved_offsets USING (consumer_group, topic, partition_id)
WHERE saved_offset IS NULL OR msg_offset >= saved_offset
