-- For a log that arrives as one micro-batch.
WITH marked AS (
    SELECT topic, partition_id, msg_offset, msg_ts, value_text AS name,
           max(msg_ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               > msg_ts + INTERVAL 4 HOURS AS is_late
    FROM messages
)
SELECT s.partition_id AS salary_partition, s.msg_offset AS salary_offset,
       p.partition_id AS person_partition, p.msg_offset AS person_offset,
       name, s.msg_ts AS salary_ts, p.msg_ts AS person_ts, 'paired' AS outcome
FROM marked s JOIN marked p USING (name)
WHERE s.topic = 'example' AND p.topic = 'test' AND NOT s.is_late AND NOT p.is_late
  AND abs(epoch_us(s.msg_ts) - epoch_us(p.msg_ts)) <= 3_600_000_000
UNION ALL
SELECT partition_id, msg_offset, NULL, NULL, name, msg_ts, NULL, 'late_salary'
FROM marked WHERE is_late AND topic = 'example'
UNION ALL
SELECT NULL, NULL, partition_id, msg_offset, name, NULL, msg_ts, 'late_person'
FROM marked WHERE is_late AND topic = 'test'
