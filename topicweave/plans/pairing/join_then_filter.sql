SELECT id, name_person, age, version_number, value_text
FROM persons JOIN messages ON name_person = value_text
WHERE topic = 'example'
