WITH rep AS (SELECT customer_id FROM customer_batch WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1),
flags AS (
  SELECT b.customer_id, b.received_at,
         b.customer_id IS NULL AS null_key,
         b.customer_id IN (SELECT customer_id FROM rep) AS repeated_key,
         b.customer_id IN (SELECT customer_id FROM customers) AS existing_key,
         length(b.gender) > 1 AS gender_too_long,
         length(b.state) > 50 AS state_too_long,
         length(b.risk_segment) > 20 AS risk_segment_too_long
  FROM customer_batch b
)
SELECT customer_id, received_at, 'null_key' AS rule FROM flags WHERE null_key
UNION ALL SELECT customer_id, received_at, 'repeated_key' FROM flags WHERE repeated_key
UNION ALL SELECT customer_id, received_at, 'existing_key' FROM flags WHERE existing_key
UNION ALL SELECT customer_id, received_at, 'gender_too_long' FROM flags WHERE gender_too_long
UNION ALL SELECT customer_id, received_at, 'state_too_long' FROM flags WHERE state_too_long
UNION ALL SELECT customer_id, received_at, 'risk_segment_too_long' FROM flags WHERE risk_segment_too_long
