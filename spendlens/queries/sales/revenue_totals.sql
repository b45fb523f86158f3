-- The number, total and mean of all purchases.
SELECT count(*) AS total_transactions, sum(cents) / 100 AS total_revenue,
       round(sum(cents) / nullif(count(*), 0)) / 100 AS avg_transaction_value
FROM purchases
