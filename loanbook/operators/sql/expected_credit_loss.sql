WITH RECURSIVE ends AS (
  SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS d
  FROM range(DATE '2020-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
seen AS (
  SELECT l.loan_id, l.branch_id, ends.d, l.expected_total_payment - coalesce(sum(r.amount_paid), 0) AS balance, coalesce(max(r.days_past_due), 0) AS worst
  FROM loans l JOIN ends ON ends.d >= l.disbursement_date LEFT JOIN repayments r ON r.loan_id = l.loan_id AND r.payment_date <= ends.d
  GROUP BY l.loan_id, l.branch_id, ends.d, l.expected_total_payment
),
states AS (
  SELECT *, CASE WHEN worst = 0 THEN 'Current' WHEN worst BETWEEN 1 AND 7 THEN '1-7 days' WHEN worst BETWEEN 8 AND 30 THEN '8-30 days'
              WHEN worst BETWEEN 31 AND 90 THEN '31-90 days' ELSE '90+ days' END AS bucket
  FROM seen
),
moves AS (SELECT bucket, lead(bucket) OVER (PARTITION BY loan_id ORDER BY d) AS next, balance FROM states),
rates AS (
  SELECT bucket, next, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY bucket) AS rate
  FROM moves WHERE next IS NOT NULL AND balance > 0 GROUP BY bucket, next
),
buckets AS (SELECT unnest(['Current', '1-7 days', '8-30 days', '31-90 days', '90+ days']) AS bucket),
filled AS (
  SELECT * FROM rates UNION ALL SELECT bucket, bucket, 1.0 FROM buckets WHERE bucket NOT IN (SELECT bucket FROM rates)
),
ahead AS (
  SELECT 0 AS step, bucket, (bucket = '90+ days')::INTEGER::DOUBLE AS chance FROM buckets
  UNION ALL
  SELECT step + 1, f.bucket, sum(f.rate * a.chance) FROM ahead a JOIN filled f ON f.next = a.bucket WHERE step < 12 GROUP BY step, f.bucket
)
SELECT s.branch_id, s.bucket AS delinquency_bucket, count(*) AS number_of_loans, sum(balance) AS balance,
       any_value(a.chance) AS default_probability, sum(balance)::DOUBLE * any_value(a.chance) AS expected_loss
FROM states s JOIN ahead a ON a.step = 12 AND a.bucket = s.bucket
WHERE s.d = DATE '2026-06-30' AND balance > 0 GROUP BY s.branch_id, s.bucket
