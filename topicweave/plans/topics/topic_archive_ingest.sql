SELECT topic, partition_id, msg_offset, msg_key, msg_value, msg_ts, ts_type,
       make_timestamp(epoch_us(msg_ts))::DATE AS msg_date
FROM topic_log
