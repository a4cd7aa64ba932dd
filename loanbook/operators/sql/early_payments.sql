SELECT r.repayment_id, r.loan_id, r.payment_date, l.disbursement_date,
       (l.disbursement_date - r.payment_date)::INTEGER AS days_early
FROM repayments r JOIN loans l ON l.loan_id = r.loan_id
WHERE r.payment_date < l.disbursement_date
