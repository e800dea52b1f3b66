WITH numbered AS (
    SELECT topic, partition_id, msg_offset,
           (row_number() OVER in_order - 1) // 100 AS chunk_no,
           coalesce(lead(msg_offset) OVER in_order, msg_offset + 1) AS next_offset
    FROM topic_log
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, chunk_no, min(msg_offset) AS from_offset,
       max(next_offset) AS until_offset, count(*) AS n_messages
FROM numbered
GROUP BY topic, partition_id, chunk_no
