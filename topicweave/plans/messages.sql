-- The log with keys and payloads as text. Malformed bytes are cut into whole or broken UTF-8
-- sequences, as in table 3-7 of the Unicode standard, and each broken one becomes U+FFFD.
WITH decoded AS (
    SELECT *, list_transform([msg_key, msg_value], lambda bytes: coalesce(
        try(decode(bytes)),
        array_to_string(list_transform(
            regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
                || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}'
                || '|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))) AS texts
    FROM topic_log
), messages AS (
    SELECT * EXCLUDE (texts), texts[1] AS key_text, texts[2] AS value_text FROM decoded
), salary_messages AS (
    SELECT partition_id AS salary_partition, msg_offset AS salary_offset, msg_ts AS salary_ts,
           value_text AS name
    FROM messages WHERE topic = 'example'
), person_messages AS (
    SELECT partition_id AS person_partition, msg_offset AS person_offset, msg_ts AS person_ts,
           value_text AS name
    FROM messages WHERE topic = 'test'
), replayed_messages AS (
    SELECT m.*
    FROM messages m SEMI JOIN offset_ranges r
      ON m.topic = r.topic AND m.partition_id = r.partition_id
     AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset
), saved_offsets AS (
    SELECT consumer_group, topic, partition_id, until_offset AS saved_offset
    FROM consumer_batches
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, partition_id
        ORDER BY batch_ts DESC, until_offset DESC) = 1
)
