SELECT *, until_offset - from_offset AS n_missing
FROM (
    SELECT topic, partition_id,
           lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1
               AS from_offset,
           msg_offset AS until_offset
    FROM topic_log
)
WHERE from_offset < until_offset
