WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.loan_amount, l.interest_rate, l.expected_total_payment, l.term_weeks,
       b.branch_id, b.region, coalesce(t.paid, 0) AS total_paid,
       l.expected_total_payment - coalesce(t.paid, 0) AS outstanding_balance
FROM loans l LEFT JOIN t USING (loan_id) LEFT JOIN branches b ON b.branch_id = l.branch_id
