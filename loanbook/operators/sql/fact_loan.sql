SELECT loan_id, customer_id, agent_id, branch_id, disbursement_date, loan_amount, term_weeks,
       interest_rate, expected_total_payment
FROM loans
