SELECT id, age, name_person AS nameperson, version_number
FROM persons
WHERE id IS NOT NULL AND age IS NOT NULL AND name_person IS NOT NULL
