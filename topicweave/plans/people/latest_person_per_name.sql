SELECT id, name_person, age, version_number
FROM persons
QUALIFY row_number() OVER (
    PARTITION BY name_person
    ORDER BY version_number DESC, age DESC NULLS LAST, id DESC NULLS LAST) = 1
