-- The fifteen highest-spending customers.
SELECT customer_id, sum(cents) / 100 AS lifetime_spend, count(*) AS transactions,
       (rank() OVER (ORDER BY sum(cents) DESC))::INT AS spend_rank
FROM purchases
GROUP BY customer_id
ORDER BY spend_rank, customer_id
LIMIT 15
