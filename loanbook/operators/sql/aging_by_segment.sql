WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
bal AS (
  SELECT l.*, coalesce(t.paid, 0) AS paid, t.worst, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT c.risk_segment,
       CASE WHEN worst = 0 THEN 'Current' WHEN worst BETWEEN 1 AND 7 THEN '1-7' WHEN worst BETWEEN 8 AND 30 THEN '8-30'
            WHEN worst BETWEEN 31 AND 60 THEN '31-60' WHEN worst BETWEEN 61 AND 90 THEN '61-90' ELSE '90+' END
         AS delinquency_bucket,
       count(*) AS number_of_loans, sum(loan_amount) AS portfolio_amount,
       count(*) FILTER (WHERE worst > 30) AS par_loans
FROM bal LEFT JOIN customers c ON c.customer_id = bal.customer_id GROUP BY ALL
