SELECT salary_partition, salary_offset, person_partition, person_offset, name, salary_ts, person_ts
FROM salary_messages JOIN person_messages USING (name)
WHERE abs(epoch_us(salary_ts) - epoch_us(person_ts)) <= 3_600_000_000
