-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma come first.
WITH names AS (
    SELECT name, trim(regexp_replace(lower(regexp_replace(
               replace(nfc_normalize(name), 'İ', 'i' || chr(775)),
               '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')),
           '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ') AS plain_name
    FROM (SELECT payee_name AS name FROM salaries UNION SELECT name_person FROM persons)
), payees AS (
    SELECT payee_name, count(*) AS n_salaries
    FROM salaries ANTI JOIN persons ON payee_name = name_person
    GROUP BY payee_name
)
SELECT payee_name, known.name AS name_person, plain_name, n_salaries
FROM payees
JOIN names written ON written.name = payee_name
JOIN (FROM names SEMI JOIN persons ON name = name_person) known USING (plain_name)
WHERE plain_name != ''
