SELECT topic, interval_start,
       row_number() OVER (
           PARTITION BY topic, interval_start ORDER BY partition_id, msg_offset)::INT AS row_no,
       partition_id, msg_offset, topic || '--' || coalesce(value_text, 'null') AS line
FROM (SELECT *, time_bucket(INTERVAL 10 SECONDS, msg_ts) AS interval_start FROM messages)
WHERE topic IN ('notes', 'test')
QUALIFY row_no <= 10
