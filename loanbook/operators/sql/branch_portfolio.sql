SELECT b.branch_id, b.region, count(*) AS total_loans, sum(l.loan_amount) AS total_disbursed
FROM loans l JOIN branches b ON b.branch_id = l.branch_id GROUP BY b.branch_id, b.region
