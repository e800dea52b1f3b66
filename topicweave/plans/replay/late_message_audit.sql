SELECT topic, partition_id, count(*) AS n_messages, count(*) FILTER (late_us > 0) AS n_late,
       count(*) FILTER (late_us > 3_600_000_000) AS n_over_hour, max(late_us) AS max_late_us
FROM (
    SELECT topic, partition_id,
           max(epoch_us(msg_ts)) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               - epoch_us(msg_ts) AS late_us
    FROM topic_log
)
GROUP BY topic, partition_id
