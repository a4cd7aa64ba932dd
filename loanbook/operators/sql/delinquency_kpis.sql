WITH t AS (SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id),
n AS (
  SELECT l.term_weeks, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding,
         (l.expected_total_payment * 100)::HUGEINT AS e_c,
         ((DATE '2026-06-30' - l.disbursement_date) // 7)::HUGEINT * (l.expected_total_payment * 100)::HUGEINT
           - (coalesce(t.paid, 0) * 100)::HUGEINT * l.term_weeks AS n_c
  FROM loans l LEFT JOIN t USING (loan_id)
),
banded AS (
  SELECT *, CASE WHEN n_c <= 0 THEN 'Current' WHEN 7 * n_c <= 30 * e_c THEN '1-30 days'
                 WHEN 7 * n_c <= 60 * e_c THEN '31-60 days' WHEN 7 * n_c <= 90 * e_c THEN '61-90 days'
                 ELSE '90+ days' END AS delinquency_bucket
  FROM n
),
by_term AS (
  SELECT delinquency_bucket, term_weeks, count(*) AS loans, sum(outstanding) AS out_sum,
         sum(n_c) FILTER (WHERE n_c > 0) * 10000000000000000 // term_weeks AS x
  FROM banded GROUP BY delinquency_bucket, term_weeks
)
SELECT delinquency_bucket, sum(loans) AS number_of_loans, sum(out_sum) AS total_outstanding,
       ((coalesce(sum(x), 0) + 500000000000) // 1000000000000)::DECIMAL(38,0) * 0.000001 AS total_arrears
FROM by_term GROUP BY delinquency_bucket
