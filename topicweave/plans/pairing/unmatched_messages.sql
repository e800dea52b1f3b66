WITH sides AS (FROM messages WHERE topic IN ('test', 'example'))
SELECT topic, partition_id, msg_offset, value_text AS name,
       CASE WHEN value_text IS NULL THEN 'null_name' ELSE 'no_partner' END AS reason
FROM sides m ANTI JOIN (SELECT DISTINCT topic, value_text FROM sides) other
  ON other.value_text = m.value_text AND other.topic != m.topic
