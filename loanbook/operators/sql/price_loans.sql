SELECT loan_id, customer_id, agent_id, branch_id, disbursement_date, loan_amount, term_weeks, interest_rate,
       round(loan_amount * (1 + interest_rate), 2)::DECIMAL(10,2) AS expected_total_payment
FROM loans
