WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
bal AS (
  SELECT l.*, coalesce(t.paid, 0) AS paid, t.worst, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT row_number() OVER (ORDER BY total_outstanding DESC, customer_id)::INTEGER AS exposure_rank,
       customer_id, number_of_loans, total_outstanding
FROM (SELECT customer_id, count(*) AS number_of_loans, sum(outstanding) AS total_outstanding
      FROM bal WHERE customer_id IS NOT NULL GROUP BY customer_id) g
WHERE total_outstanding IS NOT NULL
ORDER BY total_outstanding DESC, customer_id LIMIT 20
