WITH sound AS (
  SELECT DISTINCT * FROM customer_batch
  WHERE customer_id IS NOT NULL AND coalesce(length(gender) <= 1, true) AND coalesce(length(state) <= 50, true)
    AND coalesce(length(risk_segment) <= 20, true)
),
valid AS (SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY customer_id, received_at) = 1),
events AS (
  SELECT *, NULL::TIMESTAMP AS valid_from FROM customers
  UNION ALL BY NAME SELECT * EXCLUDE received_at, received_at::TIMESTAMP AS valid_from FROM valid
),
marked AS (
  SELECT *, row(gender, age, state, branch_id, registration_date, risk_segment)::VARCHAR AS content,
         row_number() OVER w AS place, lag(content) OVER w AS before
  FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, gender, age, state, branch_id, registration_date, risk_segment, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM marked WHERE place = 1 OR content <> before WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
