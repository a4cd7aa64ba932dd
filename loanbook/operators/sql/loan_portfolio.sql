SELECT l.loan_id, l.customer_id, l.agent_id, l.branch_id, b.region, l.disbursement_date, l.loan_amount,
       l.term_weeks, l.interest_rate, l.expected_total_payment, c.risk_segment, a.active_flag
FROM loans l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN agents a ON a.agent_id = l.agent_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
