WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.loan_amount, coalesce(t.paid, 0) AS total_paid, l.expected_total_payment,
       l.expected_total_payment - coalesce(t.paid, 0) AS remaining_balance, t.worst AS max_days_past_due
FROM loans l LEFT JOIN t USING (loan_id)
