WITH latest AS (
    FROM persons
    QUALIFY row_number() OVER (
        PARTITION BY name_person
        ORDER BY version_number DESC, age DESC NULLS LAST, id DESC NULLS LAST) = 1
)
SELECT name_person IS NOT NULL AS is_matched, age, count(*) AS n_salaries,
       count(DISTINCT payee_name) AS n_payees, sum(amount)::BIGINT AS total_amount
FROM salaries LEFT JOIN latest ON payee_name = name_person
GROUP BY is_matched, age
