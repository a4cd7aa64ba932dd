SELECT customer_id, gender, age, state, branch_id, registration_date, risk_segment FROM customers
