WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id)
SELECT l.loan_id, l.customer_id, l.branch_id, l.agent_id, b.region, l.loan_amount,
       l.expected_total_payment - coalesce(t.paid, 0) AS remaining_balance,
       t.worst AS max_days_past_due,
       CASE WHEN t.worst IS NULL THEN '90+'
            WHEN t.worst = 0 THEN 'Current'
            WHEN t.worst BETWEEN 1 AND 7 THEN '1-7'
            WHEN t.worst BETWEEN 8 AND 30 THEN '8-30'
            WHEN t.worst BETWEEN 31 AND 60 THEN '31-60'
            WHEN t.worst BETWEEN 61 AND 90 THEN '61-90'
            ELSE '90+' END AS delinquency_bucket,
       CASE WHEN t.worst > 30 THEN 1 ELSE 0 END AS par_flag,
       a.active_flag
FROM loans l LEFT JOIN t USING (loan_id)
LEFT JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN agents a ON a.agent_id = l.agent_id
