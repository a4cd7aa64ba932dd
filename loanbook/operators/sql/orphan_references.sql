SELECT 'loans' AS source_table, 'customer_id' AS source_column, customer_id AS missing_id, count(*) AS referencing_rows
FROM loans WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'loans', 'agent_id', agent_id, count(*) FROM loans
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents) GROUP BY agent_id
UNION ALL
SELECT 'loans', 'branch_id', branch_id, count(*) FROM loans
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches) GROUP BY branch_id
UNION ALL
SELECT 'agents', 'branch_id', branch_id, count(*) FROM agents
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches) GROUP BY branch_id
UNION ALL
SELECT 'customers', 'branch_id', branch_id, count(*) FROM customers
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches) GROUP BY branch_id
UNION ALL
SELECT 'repayments', 'loan_id', loan_id, count(*) FROM repayments
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans) GROUP BY loan_id
