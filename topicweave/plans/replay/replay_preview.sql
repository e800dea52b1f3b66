SELECT row_number() OVER (ORDER BY msg_offset, topic, partition_id)::INT AS row_no,
       topic, partition_id, msg_offset, value_text
FROM replayed_messages
QUALIFY row_no <= 20
