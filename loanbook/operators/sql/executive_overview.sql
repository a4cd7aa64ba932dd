WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.branch_id, b.region, b.state, l.loan_amount, l.expected_total_payment, l.term_weeks,
       l.interest_rate, l.disbursement_date, coalesce(t.paid, 0) AS total_paid,
       l.expected_total_payment - coalesce(t.paid, 0) AS outstanding_balance,
       CASE WHEN l.expected_total_payment - coalesce(t.paid, 0) > 0 THEN 1 ELSE 0 END AS active_loan_flag
FROM loans l LEFT JOIN t USING (loan_id) LEFT JOIN branches b ON b.branch_id = l.branch_id
