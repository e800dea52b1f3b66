SELECT id, age, name_person AS nameperson, version_number::BIGINT AS version_number,
       CASE WHEN age IS NULL THEN 'backfill' ELSE 'legacy' END AS origin
FROM persons
WHERE id IS NOT NULL AND name_person IS NOT NULL
