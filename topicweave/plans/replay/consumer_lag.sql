WITH followed AS (
    SELECT consumer_group, topic, partition_id FROM consumer_batches
    UNION
    SELECT consumer_group, topic, partition_id
    FROM (SELECT DISTINCT consumer_group, topic FROM consumer_batches) JOIN topic_log USING (topic)
)
SELECT consumer_group, topic, partition_id, saved_offset,
       min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end,
       count(msg_offset) FILTER (saved_offset IS NULL OR msg_offset >= saved_offset) AS n_pending,
       CASE WHEN log_start > saved_offset THEN log_start - saved_offset ELSE 0 END AS n_expired,
       coalesce(saved_offset > log_end, false) AS is_ahead
FROM followed
LEFT JOIN saved_offsets USING (consumer_group, topic, partition_id)
LEFT JOIN topic_log USING (topic, partition_id)
GROUP BY consumer_group, topic, partition_id, saved_offset
