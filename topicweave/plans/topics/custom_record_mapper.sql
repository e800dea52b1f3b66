SELECT partition_id, msg_offset, value_text AS name_person, length(value_text)::INT AS n_chars,
       'HELLO : ' || coalesce(value_text, 'null') AS greeting
FROM messages
WHERE topic = 'test'
