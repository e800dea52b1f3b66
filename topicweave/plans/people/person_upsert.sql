SELECT id, name_person, age, version_number
FROM persons
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY version_number DESC, age DESC NULLS LAST, name_person DESC NULLS LAST) = 1
