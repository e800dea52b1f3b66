WITH pairs AS (FROM salaries JOIN persons ON payee_name = name_person)
SELECT field_no, field_name, field_type, source_column, n_rows, n_rows - n_filled AS n_null,
       n_rows = n_filled AS is_exportable
FROM (
    SELECT 1, 'id', 'string', 'id', count(*), count(id) FROM pairs
    UNION ALL
    SELECT 2, 'age', 'int', 'age', count(*), count(age) FROM pairs
    UNION ALL
    SELECT 3, 'nameperson', 'string', 'name_person', count(*), count(name_person) FROM pairs
    UNION ALL
    SELECT 4, 'version_number', 'int', 'version_number', count(*), count(version_number) FROM pairs
) fields(field_no, field_name, field_type, source_column, n_rows, n_filled)
