WITH t AS (SELECT loan_id, sum(amount_paid) AS paid, max(days_past_due) AS worst FROM repayments GROUP BY loan_id),
bal AS (
  SELECT l.*, coalesce(t.paid, 0) AS paid, t.worst, l.expected_total_payment - coalesce(t.paid, 0) AS outstanding
  FROM loans l LEFT JOIN t USING (loan_id)
)
SELECT bal.agent_id, a.active_flag, count(*) AS number_of_loans, sum(loan_amount) AS total_disbursed,
       sum(outstanding) AS total_outstanding, count(*) FILTER (WHERE worst > 30) AS loans_at_risk,
       coalesce(sum(outstanding) FILTER (WHERE worst > 30), 0) AS balance_at_risk,
       CASE WHEN sum(outstanding) <> 0
            THEN coalesce(sum(outstanding) FILTER (WHERE worst > 30), 0)::DOUBLE / sum(outstanding)::DOUBLE END AS par_ratio
FROM bal LEFT JOIN agents a ON a.agent_id = bal.agent_id GROUP BY bal.agent_id, a.active_flag
