-- Amounts are rounded from their shortest decimal spelling, half away from zero.
WITH known AS (
  SELECT *, ((expected_total_payment - loan_amount) * 100)::HUGEINT AS interest FROM loans
  WHERE disbursement_date IS NOT NULL AND loan_amount IS NOT NULL AND expected_total_payment IS NOT NULL AND term_weeks >= 1
),
v AS (
  SELECT DISTINCT * FROM repayment_batch
  WHERE repayment_id IS NOT NULL AND repayment_id NOT IN (SELECT repayment_id FROM repayments)
    AND (amount_paid IS NULL OR abs(round(amount_paid::VARCHAR::DECIMAL(38,10), 2)) < 100000000)
),
first AS (SELECT * FROM v QUALIFY received_at = min(received_at) OVER (PARTITION BY repayment_id)),
accepted AS (SELECT * FROM first QUALIFY count(*) OVER (PARTITION BY repayment_id) = 1),
flows AS (
  SELECT branch_id, date_trunc('month', disbursement_date)::DATE AS m, loan_amount AS d, 0::DECIMAL(38,2) AS i, 0::DECIMAL(38,2) AS c FROM known
  UNION ALL
  SELECT branch_id, date_trunc('month', disbursement_date + 7 * (k::INTEGER - 1))::DATE, 0,
         (sign(interest) * ((2 * abs(interest) * k + term_weeks) // (2 * term_weeks) - (2 * abs(interest) * (k - 1) + term_weeks) // (2 * term_weeks)))::DECIMAL(38,0) * 0.01, 0
  FROM known, range(1, term_weeks + 1) r(k)
  UNION ALL
  SELECT branch_id, date_trunc('month', payment_date)::DATE, 0, 0, amount_paid
  FROM repayments JOIN known USING (loan_id) WHERE payment_date IS NOT NULL AND amount_paid IS NOT NULL
  UNION ALL
  SELECT branch_id, DATE '2026-07-01', 0, 0, round(amount_paid::VARCHAR::DECIMAL(38,10), 2)
  FROM accepted JOIN known USING (loan_id) WHERE amount_paid IS NOT NULL
),
-- Payments given with a date after June belong to their own month, too.
born AS (
  SELECT branch_id, min(m) AS start FROM flows GROUP BY branch_id HAVING min(m) <= DATE '2026-07-01'
),
months AS (SELECT branch_id, m::DATE AS m FROM born, range(start, DATE '2026-07-02', INTERVAL 1 MONTH) r(m)),
sums AS (
  SELECT months.branch_id, months.m, coalesce(sum(d), 0) AS d, coalesce(sum(i), 0) AS i, coalesce(sum(c), 0) AS c
  FROM months LEFT JOIN flows ON flows.branch_id IS NOT DISTINCT FROM months.branch_id AND flows.m = months.m GROUP BY ALL
)
SELECT branch_id, m AS month_start, sum(d + i - c) OVER w - (d + i - c) AS opening_balance, d AS disbursed, i AS interest_earned, c AS collected,
       sum(d + i - c) OVER w AS closing_balance
FROM sums WINDOW w AS (PARTITION BY branch_id ORDER BY m)
