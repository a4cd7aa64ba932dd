WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
bal AS (
  SELECT l.*, coalesce(t.paid, 0) AS paid, t.worst, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT count(*) AS number_of_loans, count(*) FILTER (WHERE outstanding > 0) AS active_loans,
       sum(loan_amount) AS total_disbursed, sum(expected_total_payment) AS total_expected,
       sum(paid) AS total_paid, sum(outstanding) AS total_outstanding
FROM bal
