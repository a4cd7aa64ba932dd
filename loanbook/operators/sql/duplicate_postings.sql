SELECT loan_id, payment_date, amount_paid, days_past_due, count(*) AS postings,
       min(repayment_id) AS first_repayment_id, max(repayment_id) AS last_repayment_id
FROM repayments GROUP BY loan_id, payment_date, amount_paid, days_past_due HAVING count(*) >= 2
