SELECT loan_id, repayment_id, payment_date, days_past_due
FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY repayment_id) AS rn
  FROM repayments WHERE loan_id IS NOT NULL AND days_past_due > 30
) WHERE rn = 1
