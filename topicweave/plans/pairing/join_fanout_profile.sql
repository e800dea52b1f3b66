SELECT value_text AS name,
       count(*) FILTER (topic = 'example') AS n_salaries,
       count(*) FILTER (topic = 'test') AS n_persons,
       n_salaries + n_persons AS n_held,
       n_salaries * n_persons AS n_pairs
FROM messages
WHERE topic IN ('test', 'example') AND value_text IS NOT NULL
GROUP BY value_text
