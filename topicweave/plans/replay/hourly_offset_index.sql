WITH hours AS (
    SELECT topic, partition_id, time_bucket(INTERVAL 1 HOUR, msg_ts) AS hour_start,
           count(*) AS n_messages, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset
    FROM topic_log GROUP BY ALL
)
SELECT *, (SELECT min(from_offset) FROM hours later
           WHERE later.topic = h.topic AND later.partition_id = h.partition_id
             AND later.hour_start >= h.hour_start) AS seek_offset
FROM hours h
