WITH r AS (
  SELECT loan_id, count(*) AS rows_recorded, count(*) FILTER (WHERE amount_paid > 0) AS paid_rows,
         count(*) FILTER (WHERE amount_paid = 0) AS missed_rows
  FROM repayments WHERE payment_date <= DATE '2026-06-30' GROUP BY loan_id
)
SELECT l.loan_id, least((DATE '2026-06-30' - l.disbursement_date) // 7 + 1, l.term_weeks)::INTEGER AS instalments_due,
       coalesce(r.rows_recorded, 0) AS rows_recorded, coalesce(r.paid_rows, 0) AS paid_rows,
       coalesce(r.missed_rows, 0) AS missed_rows
FROM loans l LEFT JOIN r USING (loan_id)
WHERE l.disbursement_date IS NOT NULL AND l.disbursement_date <= DATE '2026-06-30' AND l.term_weeks >= 1
