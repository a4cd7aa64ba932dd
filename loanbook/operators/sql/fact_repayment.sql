SELECT repayment_id, loan_id, payment_date, amount_paid, days_past_due FROM repayments
