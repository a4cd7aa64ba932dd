WITH dates AS (
  SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS d
  FROM range(DATE '2024-07-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
banded AS (
  SELECT l.loan_id, l.branch_id, l.loan_amount, dates.d,
         coalesce((SELECT max(r.days_past_due) FROM repayments r
                   WHERE r.loan_id = l.loan_id AND r.payment_date <= dates.d), 0) AS worst
  FROM loans l JOIN dates ON l.disbursement_date <= dates.d
),
b2 AS (SELECT *, CASE WHEN worst = 0 THEN 'Current' WHEN worst BETWEEN 1 AND 7 THEN '1-7 days'
            WHEN worst BETWEEN 8 AND 30 THEN '8-30 days' WHEN worst BETWEEN 31 AND 90 THEN '31-90 days'
            ELSE '90+ days' END AS bucket FROM banded),
pairs AS (
  SELECT loan_id, loan_amount, d AS from_date, bucket AS from_bucket,
         lead(d) OVER (PARTITION BY loan_id ORDER BY d) AS to_date,
         lead(bucket) OVER (PARTITION BY loan_id ORDER BY d) AS to_bucket
  FROM b2
)
SELECT from_date, to_date, from_bucket, to_bucket, count(*) AS number_of_loans, sum(loan_amount) AS portfolio_amount
FROM pairs WHERE to_date IS NOT NULL GROUP BY ALL
