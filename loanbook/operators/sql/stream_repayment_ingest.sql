-- Amounts are rounded from their shortest decimal spelling, half away from zero.
WITH v AS (
  SELECT * FROM repayment_batch
  WHERE repayment_id IS NOT NULL
    AND repayment_id NOT IN (SELECT repayment_id FROM repayments)
    AND (amount_paid IS NULL OR abs(round(amount_paid::VARCHAR::DECIMAL(38,10), 2)) < 100000000)
),
d AS (SELECT DISTINCT * FROM v),
f AS (SELECT repayment_id, min(received_at) AS first_at FROM d GROUP BY repayment_id),
c AS (SELECT d.* FROM d JOIN f ON d.repayment_id = f.repayment_id AND d.received_at = f.first_at),
ok AS (SELECT repayment_id FROM c GROUP BY repayment_id HAVING count(*) = 1)
SELECT c.repayment_id, c.loan_id, c.payment_date,
       round(c.amount_paid::VARCHAR::DECIMAL(38,10), 2)::DECIMAL(10,2) AS amount_paid,
       c.days_past_due, c.received_at
FROM c JOIN ok USING (repayment_id)
