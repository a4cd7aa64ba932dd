WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.loan_amount, l.expected_total_payment, coalesce(t.paid, 0) AS total_paid,
       coalesce(t.paid, 0) - l.expected_total_payment AS overpayment_amount
FROM loans l LEFT JOIN t USING (loan_id)
WHERE l.expected_total_payment IS NOT NULL AND coalesce(t.paid, 0) > l.expected_total_payment
