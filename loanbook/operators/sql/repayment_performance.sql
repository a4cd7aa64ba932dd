SELECT loan_id, sum(amount_paid) AS total_paid, max(days_past_due) AS max_days_past_due
FROM repayments GROUP BY loan_id
