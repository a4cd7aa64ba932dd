WITH due AS (
  SELECT branch_id, disbursement_date, (expected_total_payment * 100)::HUGEINT AS e_c, term_weeks AS t, k::INTEGER AS week
  FROM (SELECT * FROM loans WHERE term_weeks >= 1) l, range(l.term_weeks) r(k)
  WHERE disbursement_date IS NOT NULL AND expected_total_payment IS NOT NULL
    AND disbursement_date + 7 * k::INTEGER <= DATE '2026-06-30'
),
moves AS (
  SELECT branch_id, date_trunc('month', disbursement_date + 7 * week)::DATE AS month_start, 1 AS n,
         (2 * e_c + t) // (2 * t) AS due, 0::HUGEINT AS paid
  FROM due
  UNION ALL
  SELECT l.branch_id, date_trunc('month', r.payment_date)::DATE, 0, 0, coalesce((r.amount_paid * 100)::HUGEINT, 0)
  FROM repayments r JOIN loans l USING (loan_id)
  WHERE r.payment_date <= DATE '2026-06-30'
)
SELECT branch_id, month_start, sum(n)::BIGINT AS instalments_due,
       sum(due)::DECIMAL(38,0) * 0.01 AS amount_due, sum(paid)::DECIMAL(38,0) * 0.01 AS amount_collected,
       CASE WHEN sum(due) <> 0 THEN sum(paid)::DOUBLE / sum(due)::DOUBLE END AS efficiency
FROM moves GROUP BY branch_id, month_start
