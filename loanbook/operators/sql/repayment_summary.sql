-- Instalments are summed exactly: total expected (in cents) per term, divided once per term in units of 1e-18.
WITH paired AS (
  SELECT r.payment_date, l.agent_id, l.branch_id, l.term_weeks, r.amount_paid,
         (l.expected_total_payment * 100)::HUGEINT AS e_c
  FROM repayments r JOIN loans l ON l.loan_id = r.loan_id
), by_term AS (
  SELECT payment_date, agent_id, branch_id, term_weeks, count(*) AS n, sum(amount_paid) AS amt,
         sum(e_c) AS e_sum
  FROM paired GROUP BY ALL
), q AS (
  SELECT *, e_sum * 10000000000000000 // term_weeks AS x FROM by_term
)
SELECT payment_date, agent_id, branch_id, sum(n) AS number_of_payments, sum(amt) AS amount_paid,
       ((sum(x) + CASE WHEN sum(x) >= 0 THEN 500000000000 ELSE -500000000000 END) // 1000000000000)::DECIMAL(38,0)
         * 0.000001 AS expected_payment
FROM q GROUP BY payment_date, agent_id, branch_id
