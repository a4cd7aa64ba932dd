WITH pairs AS (
  SELECT l.loan_id, e.loan_id AS earlier_id, l.disbursement_date AS day, e.expected_total_payment AS expected
  FROM loans l JOIN loans e ON e.customer_id = l.customer_id AND e.disbursement_date < l.disbursement_date
),
owed AS (
  SELECT p.loan_id, p.earlier_id, p.expected - coalesce(sum(r.amount_paid), 0) AS balance, max(r.days_past_due) AS late
  FROM pairs p LEFT JOIN repayments r ON r.loan_id = p.earlier_id AND r.payment_date <= p.day GROUP BY p.loan_id, p.earlier_id, p.expected
)
SELECT l.loan_id, l.customer_id, l.disbursement_date, l.loan_amount, count(*) AS open_loans, sum(balance) AS open_balance, max(late) AS worst_days_past_due
FROM owed JOIN loans l USING (loan_id) WHERE balance > 0 GROUP BY ALL
