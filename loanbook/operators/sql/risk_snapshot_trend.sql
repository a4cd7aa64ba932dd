WITH d AS (SELECT DISTINCT * FROM risk_snapshots),
g AS (
  SELECT snapshot_date, region, delinquency_bucket, sum(portfolio_amount) AS portfolio_amount,
         sum(number_of_loans)::BIGINT AS number_of_loans
  FROM d GROUP BY ALL
)
SELECT snapshot_date, region, delinquency_bucket, portfolio_amount, number_of_loans,
       lag(snapshot_date) OVER w AS previous_date,
       portfolio_amount - lag(portfolio_amount) OVER w AS amount_change,
       number_of_loans - lag(number_of_loans) OVER w AS loans_change
FROM g WINDOW w AS (PARTITION BY region, delinquency_bucket ORDER BY snapshot_date)
