SELECT id, name_person, age, version_number
FROM persons
WHERE age = version_number
