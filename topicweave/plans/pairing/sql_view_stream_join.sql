SELECT amount, payee_name, age, id, name_person, version_number
FROM salaries JOIN persons ON payee_name = name_person
