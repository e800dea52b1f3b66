SELECT salary_partition, salary_offset, person_partition, person_offset, s.name,
       salary_ts, person_ts
FROM salary_messages s LEFT JOIN person_messages p ON s.name = p.name AND person_ts <= salary_ts
QUALIFY row_number() OVER (
    PARTITION BY salary_partition, salary_offset
    ORDER BY person_ts DESC, person_partition DESC, person_offset DESC) = 1
