WITH paid AS (
  SELECT loan_id, sum((amount_paid * 100)::HUGEINT) AS p FROM repayments
  WHERE payment_date <= DATE '2026-06-30' GROUP BY loan_id
),
priced AS (
  SELECT l.branch_id, l.disbursement_date, l.term_weeks, coalesce(p, 0) AS p,
         (2 * (expected_total_payment * 100)::HUGEINT + term_weeks) // (2 * term_weeks) AS a
  FROM loans l LEFT JOIN paid USING (loan_id)
  WHERE disbursement_date IS NOT NULL AND term_weeks >= 1 AND expected_total_payment IS NOT NULL
),
owed AS (
  SELECT branch_id, disbursement_date + 7 * k::INTEGER AS due_date, least(a, (k + 1) * a - p) AS unpaid
  FROM priced, range(term_weeks) r(k) WHERE a > 0
)
SELECT branch_id, date_trunc('month', due_date)::DATE AS month_start, count(*) AS unpaid_instalments,
       sum(CASE WHEN due_date <= DATE '2026-06-30' THEN unpaid ELSE 0 END)::DECIMAL(38,0) * 0.01 AS overdue_amount,
       sum(CASE WHEN due_date > DATE '2026-06-30' THEN unpaid ELSE 0 END)::DECIMAL(38,0) * 0.01 AS upcoming_amount
FROM owed WHERE unpaid > 0 GROUP BY branch_id, month_start
