SELECT partition_id, msg_offset, value_text, id, name_person, age, version_number
FROM messages JOIN persons ON value_text = name_person
WHERE topic = 'example'
