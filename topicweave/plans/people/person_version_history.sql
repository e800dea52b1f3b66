WITH versions AS (
    FROM persons
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, version_number
        ORDER BY age DESC NULLS LAST, name_person DESC NULLS LAST) = 1
)
SELECT id, version_number, name_person, age,
       lead(version_number) OVER history AS next_version,
       lead(version_number) OVER history IS NULL AS is_current,
       row_number() OVER history > 1 AND lag(name_person) OVER history IS DISTINCT FROM name_person
           AS is_renamed
FROM versions
WINDOW history AS (PARTITION BY id ORDER BY version_number)
