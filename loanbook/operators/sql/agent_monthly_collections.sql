WITH paired AS (
  SELECT date_trunc('month', r.payment_date)::DATE AS month_start, l.agent_id, l.term_weeks, r.amount_paid,
         (l.expected_total_payment * 100)::HUGEINT AS e_c
  FROM repayments r JOIN loans l ON l.loan_id = r.loan_id
  WHERE r.payment_date IS NOT NULL
), by_term AS (
  SELECT month_start, agent_id, term_weeks, count(*) AS n, sum(amount_paid) AS amt, sum(e_c) AS e_sum
  FROM paired GROUP BY ALL
), q AS (
  SELECT *, e_sum * 10000000000000000 // term_weeks AS x FROM by_term
)
SELECT agent_id, month_start, sum(n) AS number_of_payments, sum(amt) AS amount_paid,
       ((sum(x) + CASE WHEN sum(x) >= 0 THEN 500000000000 ELSE -500000000000 END) // 1000000000000)::DECIMAL(38,0)
         * 0.000001 AS expected_payment
FROM q GROUP BY agent_id, month_start
