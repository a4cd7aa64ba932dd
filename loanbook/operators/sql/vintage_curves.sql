WITH ends AS (
  SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS d
  FROM range(DATE '2020-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
seen AS (
  SELECT date_trunc('month', l.disbursement_date)::DATE AS vintage_month, ends.d, l.loan_amount,
         coalesce((SELECT max(r.days_past_due) FROM repayments r WHERE r.loan_id = l.loan_id AND r.payment_date <= ends.d), 0) AS worst
  FROM loans l JOIN ends ON ends.d >= l.disbursement_date
),
sums AS (
  SELECT vintage_month, date_diff('month', vintage_month, d)::INTEGER AS months_since,
         CASE WHEN worst = 0 THEN 'Current' WHEN worst BETWEEN 1 AND 7 THEN '1-7 days' WHEN worst BETWEEN 8 AND 30 THEN '8-30 days'
              WHEN worst BETWEEN 31 AND 90 THEN '31-90 days' ELSE '90+ days' END AS delinquency_bucket,
         count(*) AS number_of_loans, coalesce(sum(loan_amount), 0) AS portfolio_amount
  FROM seen GROUP BY ALL
)
SELECT *, portfolio_amount::DOUBLE / nullif(sum(portfolio_amount) OVER (PARTITION BY vintage_month, months_since), 0)::DOUBLE AS principal_share
FROM sums
