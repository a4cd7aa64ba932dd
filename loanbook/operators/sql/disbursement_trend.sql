SELECT year(l.disbursement_date)::INTEGER AS year, month(l.disbursement_date)::INTEGER AS month, b.region,
       count(*) AS number_of_loans, sum(l.loan_amount) AS total_disbursed
FROM loans l LEFT JOIN branches b ON b.branch_id = l.branch_id
WHERE l.disbursement_date IS NOT NULL GROUP BY ALL
