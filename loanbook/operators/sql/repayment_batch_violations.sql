WITH rep AS (SELECT repayment_id FROM repayment_batch WHERE repayment_id IS NOT NULL GROUP BY repayment_id HAVING count(*) > 1),
flags AS (
  SELECT b.repayment_id, b.loan_id, b.received_at,
         b.repayment_id IS NULL AS null_key,
         b.repayment_id IN (SELECT repayment_id FROM rep) AS repeated_key,
         b.repayment_id IN (SELECT repayment_id FROM repayments) AS existing_key,
         abs(round(b.amount_paid, 2)) >= 100000000 AS amount_overflow
  FROM repayment_batch b
)
SELECT repayment_id, loan_id, received_at, 'null_key' AS rule FROM flags WHERE null_key
UNION ALL SELECT repayment_id, loan_id, received_at, 'repeated_key' FROM flags WHERE repeated_key
UNION ALL SELECT repayment_id, loan_id, received_at, 'existing_key' FROM flags WHERE existing_key
UNION ALL SELECT repayment_id, loan_id, received_at, 'amount_overflow' FROM flags WHERE amount_overflow
