WITH due AS (
  SELECT loan_id, disbursement_date, term_weeks, (expected_total_payment * 100)::HUGEINT AS e_c,
         least((DATE '2026-06-30' - disbursement_date) // 7 + 1, term_weeks) AS n_due
  FROM loans
  WHERE disbursement_date IS NOT NULL AND expected_total_payment IS NOT NULL AND term_weeks >= 1
    AND disbursement_date <= DATE '2026-06-30'
),
sched AS (
  SELECT loan_id, k::INTEGER AS week, (disbursement_date + 7 * k::INTEGER) AS payment_date,
         ((2 * e_c + term_weeks) // (2 * term_weeks))::DECIMAL(38,0) * 0.01 AS amount_due
  FROM due, range(n_due) r(k)
)
SELECT row_number() OVER (ORDER BY loan_id, week) AS repayment_id, loan_id, week, payment_date, amount_due FROM sched
