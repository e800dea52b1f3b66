WITH cuts AS (
    SELECT consumer_group, topic, partition_id, until_offset FROM consumer_batches
    UNION
    SELECT consumer_group, topic, partition_id, from_offset
    FROM consumer_batches WHERE from_offset < until_offset
), stretches AS (
    SELECT consumer_group, topic, partition_id,
           lag(until_offset, 1, 0) OVER (
               PARTITION BY consumer_group, topic, partition_id ORDER BY until_offset)
               AS from_offset,
           until_offset
    FROM cuts
)
SELECT s.*, count(*) AS n_messages
FROM stretches s
JOIN topic_log m
  ON m.topic = s.topic AND m.partition_id = s.partition_id
 AND msg_offset >= s.from_offset AND msg_offset < s.until_offset
ANTI JOIN consumer_batches b
  ON b.consumer_group = s.consumer_group AND b.topic = s.topic AND b.partition_id = s.partition_id
 AND msg_offset >= b.from_offset AND msg_offset < b.until_offset
GROUP BY ALL
