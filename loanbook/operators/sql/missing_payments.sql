SELECT l.loan_id, l.customer_id, l.loan_amount, l.disbursement_date
FROM loans l WHERE NOT EXISTS (SELECT 1 FROM repayments r WHERE r.loan_id = l.loan_id)
