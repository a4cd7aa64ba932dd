-- Amounts are rounded from their shortest decimal spelling, half away from zero.
WITH v AS (
  SELECT DISTINCT * FROM repayment_batch
  WHERE repayment_id IS NOT NULL AND repayment_id NOT IN (SELECT repayment_id FROM repayments)
    AND (amount_paid IS NULL OR abs(round(amount_paid::VARCHAR::DECIMAL(38,10), 2)) < 100000000)
),
first AS (SELECT * FROM v QUALIFY received_at = min(received_at) OVER (PARTITION BY repayment_id)),
accepted AS (SELECT * FROM first QUALIFY count(*) OVER (PARTITION BY repayment_id) = 1),
posted AS (
  SELECT loan_id, count(*) AS n, coalesce(sum(round(amount_paid::VARCHAR::DECIMAL(38,10), 2)), 0) AS amount FROM accepted GROUP BY loan_id
),
paid AS (SELECT loan_id, sum(amount_paid) AS amount FROM repayments GROUP BY loan_id)
SELECT l.branch_id, sum(expected_total_payment - coalesce(p.amount, 0)) AS opening_balance, coalesce(sum(n), 0) AS postings,
       coalesce(sum(q.amount), 0) AS amount_posted,
       sum(expected_total_payment - coalesce(p.amount, 0) - coalesce(q.amount, 0)) AS closing_balance
FROM loans l LEFT JOIN paid p USING (loan_id) LEFT JOIN posted q USING (loan_id)
WHERE expected_total_payment IS NOT NULL GROUP BY l.branch_id
