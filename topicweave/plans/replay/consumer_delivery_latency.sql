WITH receipts AS (
    SELECT consumer_group, m.topic, min(batch_ts)::DATE AS delivery_date,
           epoch_us(min(batch_ts)) - epoch_us(msg_ts) AS wait_us
    FROM topic_log m JOIN consumer_batches b
      ON m.topic = b.topic AND m.partition_id = b.partition_id
     AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY consumer_group, m.topic, m.partition_id, msg_offset, msg_ts
)
SELECT consumer_group, topic, delivery_date, count(*) AS n_messages,
       list(wait_us ORDER BY wait_us)[(count(*) + 1) // 2] AS p50_wait_us,
       list(wait_us ORDER BY wait_us)[(99 * count(*) + 99) // 100] AS p99_wait_us,
       max(wait_us) AS max_wait_us
FROM receipts
GROUP BY consumer_group, topic, delivery_date
