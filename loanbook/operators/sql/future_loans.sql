WITH t AS (SELECT loan_id, count(*) AS n, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.branch_id, l.disbursement_date, l.loan_amount, coalesce(t.n, 0) AS repayment_rows,
       coalesce(t.paid, 0) AS total_paid
FROM loans l LEFT JOIN t USING (loan_id) WHERE l.disbursement_date > DATE '2026-06-30'
