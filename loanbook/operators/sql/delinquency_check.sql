SELECT loan_id, max(days_past_due) AS max_days_past_due, count(*) AS number_of_payments
FROM repayments GROUP BY loan_id
