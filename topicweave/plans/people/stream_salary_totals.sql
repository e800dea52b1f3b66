SELECT payee_name, count(*) AS n_salaries, sum(amount)::BIGINT AS total_amount,
       max(amount) AS max_amount
FROM salaries
GROUP BY payee_name
