SELECT 'branches' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count, count(DISTINCT state) AS distinct_count FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'region' AS column_name, count(*) AS row_count, count(*) - count(region) AS null_count, count(DISTINCT region) AS distinct_count FROM branches
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS column_name, count(*) AS row_count, count(*) - count(agent_id) AS null_count, count(DISTINCT agent_id) AS distinct_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'hire_date' AS column_name, count(*) AS row_count, count(*) - count(hire_date) AS null_count, count(DISTINCT hire_date) AS distinct_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'active_flag' AS column_name, count(*) AS row_count, count(*) - count(active_flag) AS null_count, count(DISTINCT active_flag) AS distinct_count FROM agents
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count, count(DISTINCT gender) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, count(*) AS row_count, count(*) - count(age) AS null_count, count(DISTINCT age) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count, count(DISTINCT state) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'registration_date' AS column_name, count(*) AS row_count, count(*) - count(registration_date) AS null_count, count(DISTINCT registration_date) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'risk_segment' AS column_name, count(*) AS row_count, count(*) - count(risk_segment) AS null_count, count(DISTINCT risk_segment) AS distinct_count FROM customers
UNION ALL
SELECT 'loans' AS table_name, 'loan_id' AS column_name, count(*) AS row_count, count(*) - count(loan_id) AS null_count, count(DISTINCT loan_id) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'agent_id' AS column_name, count(*) AS row_count, count(*) - count(agent_id) AS null_count, count(DISTINCT agent_id) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count(branch_id) AS null_count, count(DISTINCT branch_id) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'disbursement_date' AS column_name, count(*) AS row_count, count(*) - count(disbursement_date) AS null_count, count(DISTINCT disbursement_date) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'loan_amount' AS column_name, count(*) AS row_count, count(*) - count(loan_amount) AS null_count, count(DISTINCT loan_amount) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'term_weeks' AS column_name, count(*) AS row_count, count(*) - count(term_weeks) AS null_count, count(DISTINCT term_weeks) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'interest_rate' AS column_name, count(*) AS row_count, count(*) - count(interest_rate) AS null_count, count(DISTINCT interest_rate) AS distinct_count FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'expected_total_payment' AS column_name, count(*) AS row_count, count(*) - count(expected_total_payment) AS null_count, count(DISTINCT expected_total_payment) AS distinct_count FROM loans
UNION ALL
SELECT 'repayments' AS table_name, 'repayment_id' AS column_name, count(*) AS row_count, count(*) - count(repayment_id) AS null_count, count(DISTINCT repayment_id) AS distinct_count FROM repayments
UNION ALL
SELECT 'repayments' AS table_name, 'loan_id' AS column_name, count(*) AS row_count, count(*) - count(loan_id) AS null_count, count(DISTINCT loan_id) AS distinct_count FROM repayments
UNION ALL
SELECT 'repayments' AS table_name, 'payment_date' AS column_name, count(*) AS row_count, count(*) - count(payment_date) AS null_count, count(DISTINCT payment_date) AS distinct_count FROM repayments
UNION ALL
SELECT 'repayments' AS table_name, 'amount_paid' AS column_name, count(*) AS row_count, count(*) - count(amount_paid) AS null_count, count(DISTINCT amount_paid) AS distinct_count FROM repayments
UNION ALL
SELECT 'repayments' AS table_name, 'days_past_due' AS column_name, count(*) AS row_count, count(*) - count(days_past_due) AS null_count, count(DISTINCT days_past_due) AS distinct_count FROM repayments
