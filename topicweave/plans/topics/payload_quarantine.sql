SELECT topic, partition_id, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'missing'
            WHEN encode(value_text) != msg_value THEN 'malformed'
            WHEN regexp_full_match(value_text, '[ \t\r\n]*') THEN 'blank'
            ELSE 'ok' END AS verdict,
       octet_length(msg_value)::INT AS n_bytes,
       CASE WHEN verdict = 'ok' THEN value_text END AS name
FROM messages
WHERE topic IN ('test', 'example')
