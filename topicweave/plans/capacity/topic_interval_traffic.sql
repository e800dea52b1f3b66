SELECT topic, time_bucket(INTERVAL 10 SECONDS, msg_ts) AS interval_start, count(*) AS n_messages,
       count(*) - count(msg_value) AS n_null,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes
FROM topic_log
GROUP BY topic, interval_start
