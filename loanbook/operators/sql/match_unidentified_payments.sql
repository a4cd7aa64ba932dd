WITH unknown AS (
  SELECT * FROM repayments r WHERE amount_paid > 0 AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = r.loan_id)
),
due AS (
  SELECT loan_id, disbursement_date + 7 * k::INTEGER AS due_date,
         ((2 * (expected_total_payment * 100)::HUGEINT + term_weeks) // (2 * term_weeks))::DECIMAL(38,0) * 0.01 AS amount
  FROM loans, range(term_weeks) r(k) WHERE disbursement_date IS NOT NULL AND expected_total_payment IS NOT NULL
),
missed AS (
  SELECT due.* FROM due JOIN repayments r ON r.loan_id = due.loan_id AND r.payment_date = due.due_date
  GROUP BY ALL HAVING max(r.amount_paid) = 0
),
pairs AS (
  SELECT u.repayment_id, m.loan_id, m.due_date, count(*) OVER (PARTITION BY u.repayment_id) AS candidates,
         count(*) OVER (PARTITION BY m.loan_id, m.due_date) AS rivals
  FROM unknown u JOIN missed m ON m.amount = u.amount_paid AND u.payment_date BETWEEN m.due_date AND m.due_date + 30
),
best AS (
  SELECT repayment_id, max(candidates) AS candidates, max(loan_id) FILTER (WHERE candidates = 1 AND rivals = 1) AS loan_id,
         max(due_date) FILTER (WHERE candidates = 1 AND rivals = 1) AS due_date
  FROM pairs GROUP BY repayment_id
)
SELECT u.repayment_id, u.payment_date, u.amount_paid, coalesce(b.candidates, 0) AS candidates,
       b.loan_id AS matched_loan_id, b.due_date AS matched_due_date
FROM unknown u LEFT JOIN best b USING (repayment_id)
