WITH requests AS (
    SELECT topic, partition_id, from_offset, until_offset, count(*) AS n_requests
    FROM offset_ranges GROUP BY ALL
), held AS (
    SELECT topic, partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM topic_log GROUP BY ALL
)
SELECT r.*,
       (SELECT count(*) FROM topic_log m
        WHERE m.topic = r.topic AND m.partition_id = r.partition_id
          AND msg_offset >= from_offset AND msg_offset < until_offset) AS n_messages,
       CASE WHEN from_offset > until_offset THEN 'inverted'
            WHEN from_offset = until_offset THEN 'empty'
            WHEN lowest IS NULL THEN 'no_partition'
            WHEN from_offset < lowest THEN 'before_start'
            WHEN until_offset > highest + 1 THEN 'past_end'
            ELSE 'ok' END AS verdict
FROM requests r LEFT JOIN held USING (topic, partition_id)
