WITH latest AS (
    FROM persons
    QUALIFY row_number() OVER (
        PARTITION BY name_person
        ORDER BY version_number DESC, age DESC NULLS LAST, id DESC NULLS LAST) = 1
)
SELECT payee_name, amount, name_person IS NOT NULL AS is_matched, id, age, version_number
FROM salaries LEFT JOIN latest ON payee_name = name_person
