WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.loan_amount, l.expected_total_payment, coalesce(t.paid, 0) AS total_paid,
       l.expected_total_payment - coalesce(t.paid, 0) AS remaining_balance,
       CASE WHEN l.expected_total_payment IS NULL THEN 'Error'
            WHEN coalesce(t.paid, 0) > l.expected_total_payment THEN 'Overpaid'
            WHEN coalesce(t.paid, 0) = l.expected_total_payment THEN 'Closed'
            ELSE 'Open' END AS loan_status
FROM loans l LEFT JOIN t USING (loan_id)
