-- An instalment is settled on the first day after the last one on which less than all dues up to it had been paid.
WITH due AS (
  SELECT loan_id, disbursement_date, term_weeks, (expected_total_payment * 100)::HUGEINT AS e_c,
         least((DATE '2026-06-30' - disbursement_date) // 7 + 1, term_weeks) AS n_due
  FROM loans
  WHERE disbursement_date <= DATE '2026-06-30' AND expected_total_payment IS NOT NULL AND term_weeks >= 1
),
s AS (
  SELECT loan_id, k::INTEGER AS week, disbursement_date + 7 * k::INTEGER AS due_date,
         ((2 * e_c + term_weeks) // (2 * term_weeks))::DECIMAL(38,0) * 0.01 AS amount_due
  FROM due, range(n_due) r(k)
),
days AS (
  SELECT DISTINCT loan_id, payment_date, sum(amount_paid) OVER (PARTITION BY loan_id ORDER BY payment_date) AS total
  FROM repayments WHERE payment_date <= DATE '2026-06-30' AND amount_paid IS NOT NULL
),
low AS (
  SELECT s.loan_id, s.week, max(d.payment_date) FILTER (WHERE d.total < s.amount_due * (s.week + 1)) AS last_short,
         arg_max(d.total, d.payment_date) AS paid
  FROM s LEFT JOIN days d ON d.loan_id = s.loan_id GROUP BY s.loan_id, s.week, s.amount_due
),
settled AS (
  SELECT s.*, coalesce(low.paid, 0) - s.amount_due * s.week AS rest,
         (SELECT min(d.payment_date) FROM days d
          WHERE d.loan_id = s.loan_id AND d.payment_date > coalesce(low.last_short, DATE '1900-01-01')) AS settled_date
  FROM s JOIN low USING (loan_id, week)
)
SELECT loan_id, week, due_date, amount_due, greatest(0, least(amount_due, rest)) AS amount_covered, settled_date,
       greatest(0, coalesce(settled_date, DATE '2026-06-30') - due_date) AS days_late
FROM settled WHERE amount_due > 0
