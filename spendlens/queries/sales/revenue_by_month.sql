-- Purchases and revenue per month.
SELECT month, count(*) AS transactions, sum(cents) / 100 AS revenue FROM purchases GROUP BY month
