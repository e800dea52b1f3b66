SELECT salary_partition, salary_offset, person_partition, person_offset, s.name,
       person_offset IS NOT NULL AS is_matched
FROM salary_messages s LEFT JOIN person_messages p
  ON s.name = p.name AND abs(epoch_us(salary_ts) - epoch_us(person_ts)) <= 3_600_000_000
