WITH reach AS (
    SELECT consumer_group, topic, partition_id, max(until_offset) AS furthest
    FROM consumer_batches GROUP BY ALL
), counted AS (
    SELECT r.consumer_group, r.topic, r.partition_id, msg_offset, count(b.batch_ts) AS deliveries
    FROM reach r
    JOIN topic_log m
      ON m.topic = r.topic AND m.partition_id = r.partition_id AND msg_offset < furthest
    LEFT JOIN consumer_batches b
      ON b.consumer_group = r.consumer_group AND b.topic = r.topic
     AND b.partition_id = r.partition_id AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
)
SELECT consumer_group, topic, partition_id,
       count(*) FILTER (deliveries = 0) AS n_skipped,
       count(*) FILTER (deliveries = 1) AS n_once,
       count(*) FILTER (deliveries > 1) AS n_repeated,
       coalesce(sum(deliveries - 1) FILTER (deliveries > 1), 0)::BIGINT AS n_extra
FROM reach LEFT JOIN counted USING (consumer_group, topic, partition_id)
GROUP BY consumer_group, topic, partition_id
