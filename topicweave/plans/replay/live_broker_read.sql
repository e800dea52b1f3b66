-- For a log from which nothing expires between the two reads.
SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(*) AS n_streamed, count(*) AS n_fetched, 0::BIGINT AS n_expired
FROM topic_log
WHERE topic IN ('test', 'example')
GROUP BY topic, partition_id
