-- Exact arithmetic in integer cents; quotients in units of 1e-18, rounded half away from zero to 6 places.
WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments  GROUP BY loan_id),
base AS (
  SELECT l.*, b.region, b.state, coalesce(t.paid, 0) AS p,
         ((DATE '2026-06-30' - l.disbursement_date) // 7)::INTEGER AS w
  FROM (SELECT * FROM loans ) l
  LEFT JOIN t USING (loan_id) LEFT JOIN branches b ON b.branch_id = l.branch_id
),
n AS (
  SELECT *, (expected_total_payment * 100)::HUGEINT AS e_c,
         w::HUGEINT * (expected_total_payment * 100)::HUGEINT - (p * 100)::HUGEINT * term_weeks AS n_c
  FROM base
),
q AS (
  SELECT *, e_c * 10000000000000000 // term_weeks AS x_weekly,
         w::HUGEINT * e_c * 10000000000000000 // term_weeks AS x_due,
         n_c * 10000000000000000 // term_weeks AS x_gap
  FROM n
)
SELECT loan_id, branch_id, region, state, disbursement_date, term_weeks, expected_total_payment, interest_rate,
       p AS total_paid, expected_total_payment - p AS outstanding_balance, w AS weeks_elapsed,
       ((x_weekly + CASE WHEN x_weekly >= 0 THEN 500000000000 ELSE -500000000000 END) // 1000000000000)::DECIMAL(38,0) * 0.000001 AS weekly_payment,
       ((x_due + CASE WHEN x_due >= 0 THEN 500000000000 ELSE -500000000000 END) // 1000000000000)::DECIMAL(38,0) * 0.000001 AS expected_paid_to_date,
       ((x_gap + CASE WHEN x_gap >= 0 THEN 500000000000 ELSE -500000000000 END) // 1000000000000)::DECIMAL(38,0) * 0.000001 AS payment_gap,
       CASE WHEN n_c <= 0 THEN 'Current'
            WHEN 7 * n_c <= 30 * e_c THEN '1-30 days'
            WHEN 7 * n_c <= 60 * e_c THEN '31-60 days'
            WHEN 7 * n_c <= 90 * e_c THEN '61-90 days'
            ELSE '90+ days' END AS delinquency_bucket
FROM q
