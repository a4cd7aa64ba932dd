WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
bal AS (
  SELECT l.*, coalesce(t.paid, 0) AS paid, t.worst, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT bal.customer_id, c.risk_segment, count(*) AS number_of_loans, sum(loan_amount) AS total_disbursed,
       sum(outstanding) AS total_outstanding, count(*) FILTER (WHERE outstanding > 0) AS open_loans
FROM bal LEFT JOIN customers c ON c.customer_id = bal.customer_id
WHERE bal.customer_id IS NOT NULL GROUP BY bal.customer_id, c.risk_segment
