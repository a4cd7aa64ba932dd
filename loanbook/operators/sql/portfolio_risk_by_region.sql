WITH t AS (SELECT loan_id, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
aging AS (
  SELECT l.loan_id, l.branch_id, l.loan_amount, coalesce(t.worst, 0) AS max_days_past_due,
         CASE WHEN coalesce(t.worst, 0) = 0 THEN 'Current'
              WHEN coalesce(t.worst, 0) BETWEEN 1 AND 7 THEN '1-7 days'
              WHEN coalesce(t.worst, 0) BETWEEN 8 AND 30 THEN '8-30 days'
              WHEN coalesce(t.worst, 0) BETWEEN 31 AND 90 THEN '31-90 days'
              ELSE '90+ days' END AS delinquency_bucket
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT b.region, a.delinquency_bucket, sum(a.loan_amount) AS portfolio_amount, count(*) AS number_of_loans
FROM aging a JOIN branches b ON b.branch_id = a.branch_id GROUP BY b.region, a.delinquency_bucket
