SELECT row_number() OVER (ORDER BY n DESC, loan_id)::INTEGER AS load_rank, loan_id, n AS number_of_rows,
       n::DOUBLE / (SELECT count(*) FROM repayments) AS share
FROM (SELECT loan_id, count(*) AS n FROM repayments WHERE loan_id IS NOT NULL GROUP BY loan_id) g
ORDER BY n DESC, loan_id LIMIT 10
